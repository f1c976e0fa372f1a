"""Personal data: fixed identifier shapes, and identifiers found by the company they keep.

E-mail and IP addresses, card and phone numbers have shapes of their own and
serve as seeds. The words around them are lexical patterns ("staff number",
"reach me at"). Patterns and the identifier-like tokens they surround form a
graph, which Spark scores in rounds: a pattern is as good as the share of its
uses in all texts that surround known identifiers, and a token is as good as its best
pattern. Tokens next to high-confidence patterns are reported as identifiers of
the kind ``learned``.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.llm.storage import stored
from revspine.llm.texts import over_texts, slices, text_udf

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED = "learned"

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile("[0-9@]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")

# An unseen identifier has this many digits at least, next to a pattern that
# surrounds known identifiers in half its uses and at least five distinct ones.
MIN_DIGITS = 5
CONFIDENCE = 0.5
SUPPORT = 5
ROUNDS = 2
CONTEXT_CHARS = 80
# Where a word may be cut by an identifier that touches it: "(x@y.org" and "x@y.org),".
OPENING = re.compile(r"(?<=[\W_])(?!^)")
CLOSING = re.compile(r"(?<!^)(?=[\W_])")
# Word pairs are looked up in so many checksum classes before they leave a task.
CLASSES = 1 << 20
# A task adds up so many distinct pairs before it gives them out.
HELD_PAIRS = 300_000

SCAN = ("struct<found array<struct<start:int,end:int,rank:int>>, "
        "mentions array<struct<start:int,end:int,token:string,seed:boolean,patterns:array<string>>>>")


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each @ outwards."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed_shapes(text: str) -> list[tuple[int, int, int]]:
    """``(start, rank of the kind, end)`` of every identifier with a shape of its own, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if 14 <= len(m[0]) <= 37 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def surroundings(text: str, start: int, end: int) -> list[str]:
    """The two words before and the two after a span, in lower case."""
    before = text[max(0, start - CONTEXT_CHARS):start].split()[-2:]
    after = text[end:end + CONTEXT_CHARS].split()[:2]
    out = []
    for side, pair in (("<", before), (">", after)):
        if len(pair) == 2 and not TELLING.search(phrase := " ".join(pair)):
            out.append(side + phrase.lower())
    return out


def scan(text: str | Column) -> Column:
    """Identifiers of fixed shape, and every mention that may teach or follow a pattern."""
    def one(text: str | None) -> dict:
        if not text or not TELLING.search(text):
            return {"found": [], "mentions": []}
        found = fixed_shapes(text)
        spans = [(a, b, True) for a, _, b in found]
        free = sorted((a, b) for a, b, _ in spans)
        i = 0
        for m in TOKEN.finditer(text):
            if sum(map(str.isdigit, m[0])) < MIN_DIGITS:
                continue
            core = m[0].strip("\"'.,;:!?()[]{}<>#$%&*|=")
            start = m.start() + m[0].find(core)
            while i < len(free) and free[i][1] <= start:
                i += 1
            if core and not (i < len(free) and free[i][0] < start + len(core)):
                spans.append((start, start + len(core), False))
        return {"found": [{"start": a, "end": b, "rank": rank} for a, rank, b in found],
                "mentions": [{"start": a, "end": b, "token": text[a:b], "seed": seed, "patterns": patterns}
                             for a, b, seed in spans if (patterns := surroundings(text, a, b))]}

    kind = pa.struct([
        ("found", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("rank", pa.int32())]))),
        ("mentions", pa.list_(pa.struct([
            ("start", pa.int32()), ("end", pa.int32()), ("token", pa.string()), ("seed", pa.bool_()),
            ("patterns", pa.list_(pa.string()))])))])
    return text_udf(lambda texts: pa.array([one(x) for x in texts.to_pylist()], kind), SCAN)(text)


def pattern_uses(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern, uses``: how often the word pair of each pattern occurs in all texts."""
    kept = np.zeros(CLASSES, bool)
    kept[[r[0] for r in patterns.select(F.crc32("pattern") % CLASSES).distinct().collect()]] = True

    def known(pairs: Counter[tuple[str, str]]) -> pa.RecordBatch:
        uses: Counter[str] = Counter()
        for (first, second), n in pairs.items():
            first, second = first.lower(), second.lower()
            uses[f"<{first} {second}"] += n
            uses[f">{first} {second}"] += n
            if not second.isalnum():
                for m in OPENING.finditer(second[:CONTEXT_CHARS]):
                    if m.end() < len(second):
                        uses[f"<{first} {second[:m.end()]}"] += n
            if not first.isalnum():
                for m in CLOSING.finditer(end := first[-CONTEXT_CHARS:]):
                    if m.end() < len(end):
                        uses[f">{end[m.end():]} {second}"] += n
        found = [(k, n) for k, n in uses.items() if kept[zlib.crc32(k.encode()) % CLASSES]]
        return pa.RecordBatch.from_pydict({"pattern": pa.array([k for k, _ in found], pa.string()),
                                           "uses": pa.array([n for _, n in found], pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            for texts in slices(batch["text"]):
                for text in texts.to_pylist():
                    words = (text or "").split()
                    pairs.update(zip(words, words[1:]))
                if len(pairs) > HELD_PAIRS:
                    yield known(pairs)
                    pairs.clear()
        yield known(pairs)

    return over_texts(documents.select("text"), count, "pattern string, uses long").groupBy("pattern").agg(
        F.sum("uses").alias("uses")).join(patterns, "pattern", "left_semi")


def confident_patterns(mentions: DataFrame, documents: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Patterns whose surroundings are identifiers, from ``token, seed, pattern`` and all texts.

    A pattern's confidence is the share of all its uses, its support the number
    of distinct identifiers, so copies of a text do not add to it. In each round the tokens next to confident patterns join the known
    ones and may support further patterns.
    """
    edges = stored(mentions.groupBy("pattern", "token").agg(F.max("seed").alias("seed"), F.count("*").alias("mentions")),
                   "identifier-patterns")
    # Patterns next to fewer tokens cannot reach the support.
    candidates = stored(edges.groupBy("pattern").agg(F.count("*").alias("tokens"), F.sum("mentions").alias("least")).where(
        F.col("tokens") >= SUPPORT).select("pattern", "least"), "identifier-patterns")
    uses = stored(candidates.join(pattern_uses(documents, candidates.select("pattern")), "pattern", "left").select(
        "pattern", F.greatest("uses", "least").alias("uses")), "pattern-uses")
    edges = edges.join(uses, "pattern")
    known = edges.withColumn("belief", F.col("seed").cast("double"))
    for step in range(rounds):
        patterns = (known.groupBy("pattern").agg((F.sum(F.col("belief") * F.col("mentions")) / F.first("uses")).alias("confidence"),
                                                 F.sum((F.col("belief") > 0).cast("int")).alias("support"))
                    .where((F.col("confidence") >= CONFIDENCE) & (F.col("support") >= SUPPORT)).select("pattern", "confidence"))
        if step < rounds - 1:
            tokens = edges.join(patterns, "pattern").groupBy("token").agg(F.max("confidence").alias("best"))
            known = edges.join(tokens, "token", "left").withColumn(
                "belief", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))))
    return patterns


def find_identifiers(documents: DataFrame) -> DataFrame:
    """``doc_id`` and its ``identifiers`` (``array<struct<start, end, kind>>``, by start and kind) for every row.

    Positions are code points, the end exclusive. Null and empty texts have none.
    """
    scanned = stored(documents.select("doc_id", scan("text").alias("x")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "x.*"), "identifier-scan")
    mentions = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*").select(
        "row", "start", "end", "token", "seed", F.explode("patterns").alias("pattern"))
    learned = (mentions.where("not seed").join(confident_patterns(mentions, documents), "pattern", "left_semi")
               .select("row", "start", "end").distinct()
               .groupBy("row").agg(F.collect_list(F.struct("start", F.lit(len(BASE_KINDS)).alias("rank"), "end")).alias("learned")))
    kinds = F.array(*[F.lit(kind) for kind in (*BASE_KINDS, LEARNED)])
    fixed = F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end")))
    together = F.array_sort(F.concat(fixed, F.coalesce("learned", F.array().cast("array<struct<start:int,rank:int,end:int>>"))))
    return scanned.select("row", "doc_id", "found").join(learned, "row", "left").select("doc_id", F.transform(
        together, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), kinds[x["rank"]].alias("kind"))).alias("identifiers"))
