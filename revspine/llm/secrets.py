"""Secret scan: known credential shapes, and tokens that only chance would write.

Three fixed patterns find assigned credentials, cloud access keys and long hex
strings. A battery of randomness tests then judges every other long token: its
encoding is inferred, and its symbols are tested for a uniform alphabet
(chi-squared), for runs above and below the middle of the alphabet, and for
serial correlation. A token is a secret when the joined tests do not contradict
pure chance, while writing of its length would hardly look so even. The second
test takes the length into account and is held to a false-discovery rate over
all distinct tokens of the corpus (Benjamini-Hochberg). Everything is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revspine.llm.columns import let

# kind: (pattern, group whose length counts, least length), in report order
BASE_KINDS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = [*BASE_KINDS, "random"]

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# encoding: (what its tokens look like, its alphabet), the narrowest first
ENCODINGS = {
    "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef"),
    "base32": (r"^[A-Z2-7]+=*$", UPPER + "234567"),
    "base36": (r"^[a-z0-9]+$", DIGITS + LOWER),
    "base64": (r"^[A-Za-z0-9+/_-]+=*$", UPPER + LOWER + DIGITS + "+/"),
}
# Chance that two letters of a written text agree; narrow alphabets repeat more.
COINCIDENCE = 0.065
CHANCE_LEVEL = 0.01
FALSE_DISCOVERY_RATE = 0.05
BINS_PER_E = 8


def fold(items: Column, begin: Column, empty: Column, run_block: Callable[[Column, Column, Column], Column]) -> Column:
    """Run through ``items`` with a position ``at`` and a growing result ``out``; returns ``out``.

    Each step copies the result so far. So the items are taken in blocks of about the root of
    their number, whose results are joined: a text with very many matches takes little
    more time for each. ``run_block(state, block, origin)`` takes one block
    further from the position ``origin``.
    """
    state = lambda at, out: F.struct(at.alias("at"), out.alias("out"))

    def run(all_items: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(all_items))), F.lit(1)).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(all_items) / width).cast("int")),
                             lambda i: F.slice(all_items, i * width + 1, width))
        return F.aggregate(blocks, state(begin, empty), lambda acc, block: let(
            run_block(state(acc["at"], empty), block, acc["at"]),
            lambda own: state(own["at"], F.concat(acc["out"], own["out"]))), lambda acc: acc["out"])

    return let(items, run)


def spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of ``(start, end, kind, token)`` in code points.

    Gaps between matches and the matches themselves alternate, so running
    lengths give the positions. Matches whose group is too short are dropped.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    none = F.expr("cast(array() as array<struct<start:int,end:int,kind:string,token:string>>)")

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        one = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["hit"].alias("token"))
        return F.struct(end.alias("at"), F.when(F.length(x["part"]) >= least, F.concat(acc["out"], F.array(one)))
                        .otherwise(acc["out"]).alias("out"))

    return F.when(text.rlike(pattern), fold(parts, F.lit(0), none, lambda start, block, _: F.aggregate(block, start, step))).otherwise(none)


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation, within 0.0002)."""
    z = F.least(F.greatest(z, F.lit(-12.0)), F.lit(12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def doubt(token: Column) -> Column:
    """Chance that ordinary writing of this length looks as even as ``token``; 1 when chance is ruled out.

    Tokens of letters only are words, tokens of digits only are numbers: both give 1.
    """
    own = F.regexp_replace(F.translate(token, "-_", "+/"), "=+$", "")
    hexadecimal = F.translate(own, "ABCDEF", "abcdef").alias("own"), F.lit(ENCODINGS["hex"][1]).alias("alphabet")
    encoded = F.when(token.rlike(ENCODINGS["hex"][0]), F.struct(*hexadecimal))
    for name in list(ENCODINGS)[1:]:
        look, alphabet = ENCODINGS[name]
        encoded = encoded.when(token.rlike(look), F.struct(own.alias("own"), F.lit(alphabet).alias("alphabet")))

    def tests(x: Column) -> Column:
        """Length, alphabet size, and the raw statistics of the three tests."""
        middle = (F.length(x["alphabet"]) + 1) / F.lit(2.0)
        symbols = F.split(x["own"], "(?!^)")
        squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda acc, c: acc + F.pow(
            F.length(x["own"]) - F.length(F.replace(x["own"], c, F.lit(""))), F.lit(2.0)))
        start = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("turns"), F.lit(0.0).alias("product"))
        pairs = F.aggregate(F.transform(symbols, lambda c: F.instr(x["alphabet"], c) - middle), start,
                            lambda acc, at: F.struct(
                                at.alias("last"),
                                (acc["turns"] + F.when(acc["last"] * at < 0, 1.0).otherwise(0.0)).alias("turns"),
                                (acc["product"] + F.coalesce(acc["last"] * at, F.lit(0.0))).alias("product")))
        return F.struct(F.length(x["own"]).cast("double").alias("n"), F.length(x["alphabet"]).cast("double").alias("k"),
                        squares.alias("squares"), pairs.alias("pairs"))

    def judged(x: Column) -> Column:
        n, k = x["n"], x["k"]
        chi = x["squares"] * k / n - n
        even = upper_tail((chi - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n))
        runs = 2 * upper_tail(F.abs(x["pairs"]["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        serial = 2 * upper_tail(F.abs(x["pairs"]["product"]) / ((k * k - 1) / 12) / F.sqrt(n - 1))
        chance = let(-F.log(even * F.least(runs, F.lit(1.0)) * F.least(serial, F.lit(1.0))),
                     lambda h: F.exp(-h) * (1 + h + h * h / 2))  # three tests joined by Fisher's method
        excess = (n - 1) * (F.greatest(k * COINCIDENCE, F.lit(1.75)) - 1)
        writing = upper_tail((k - 1 + excess - chi) / F.sqrt(2 * (k - 1 + 2 * excess)))
        return F.when(chance >= CHANCE_LEVEL, writing).otherwise(1.0)

    mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    return F.coalesce(F.when(mixed, let(let(encoded, tests), judged)), F.lit(1.0))


def discovery_cutoff(documents: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> float:
    """The largest doubt at which at most a share ``rate`` of the tokens found is expected to be writing.

    Every distinct token of the corpus is one test, so copies do not weigh.
    Doubts are counted in logarithmic bins, which keeps the ranking to a few
    hundred rows. Without candidates nothing is found, and the cutoff is -1.
    """
    tokens = F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))
    judged = F.transform(tokens, lambda t: F.struct(t.alias("token"), doubt(t).alias("doubt")))
    tokens = documents.select(F.explode(judged).alias("x")).select("x.*").distinct()
    bins = tokens.groupBy(F.floor(-F.log("doubt") * BINS_PER_E).alias("bin")).count()
    edge = F.exp(-F.col("bin") / BINS_PER_E)
    found = F.sum("count").over(Window.orderBy(F.desc("bin")))
    ranked = bins.select(edge.alias("edge"), found.alias("found"), F.sum("count").over(Window.partitionBy()).alias("all"))
    best = ranked.where(F.col("edge") <= rate * F.col("found") / F.col("all")).agg(F.max("edge")).first()[0]
    return -1.0 if best is None else float(best)


def secret_spans(text: str | Column, cutoff: float) -> Column:
    """All secrets of a text, ordered by start and kind: ``array<struct<start, end, kind>>``; null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    rank = {kind: i for i, kind in enumerate(KINDS)}
    fixed = [spans(text, kind, *rule) for kind, rule in BASE_KINDS.items()]
    chance = F.filter(spans(text, "random", TOKEN), lambda x: doubt(x["token"]) <= cutoff)
    order = F.create_map(*[F.lit(v) for pair in rank.items() for v in pair])
    keyed = F.transform(F.concat(*fixed, chance), lambda x: F.struct(x["start"], order[x["kind"]], x["end"], x["kind"]))
    return F.transform(F.array_sort(keyed), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))


def find_secrets(documents: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """``doc_id`` and its ``secrets`` for every document; see ``secret_spans``."""
    return documents.select("doc_id", secret_spans("text", discovery_cutoff(documents, rate)).alias("secrets"))


def mask_secrets(documents: DataFrame, mask: str = "[secret]", rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """All documents with their columns; secrets in ``text`` are replaced by ``mask``.

    Overlapping secrets give one mask. Texts without secrets, null included, stay as they are.
    """
    text = F.col("text")

    def block_masked(start: Column, block: Column, origin: Column) -> Column:
        """One block's secrets, cut from the block's own part of the text."""
        end = F.greatest(F.array_max(F.transform(block, lambda x: x["end"])), origin)

        def step(own: Column, acc: Column, x: Column) -> Column:
            gap = F.when(x["start"] >= acc["at"], F.concat(
                own.substr(acc["at"] - origin + 1, x["start"] - acc["at"]), F.lit(mask)))
            return F.struct(F.greatest(acc["at"], x["end"]).alias("at"),
                            F.concat(acc["out"], F.coalesce(gap, F.lit(""))).alias("out"))

        return let(text.substr(origin + 1, end - origin), lambda own: F.aggregate(block, start, lambda acc, x: step(own, acc, x)))

    def masked(found: Column) -> Column:
        rest = text.substr(F.array_max(F.transform(found, lambda x: x["end"])) + 1, F.length(text))
        return F.when(F.size(found) == 0, text).otherwise(F.concat(fold(found, F.lit(0), F.lit(""), block_masked), rest))

    return documents.withColumn("text", let(secret_spans("text", discovery_cutoff(documents, rate)), masked))
