"""Language identification with bit-sliced Bloom filters over character n-grams.

Every position of the filter holds one bit per language, so one look-up (the
AND of a few positions) returns all languages that use an n-gram. A text's
n-grams are looked up once, the hits are counted per language, corrected for
the filter's false positives, and the language with most hits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.llm.texts import flat, over_texts, slices, struct, text_udf

UNDETERMINED = "und"
GRAM_BYTES = 4
HASHES = 3
# An n-gram belongs to a language that gives it at least this share of its text,
# unless another language uses it ten times as often. At most 1 / MIN_RATE
# n-grams per language pass, so the filter's size is bounded by the languages.
MIN_RATE = 2e-5
FOREIGN = 10.0

# Letters lower-cased, everything else one blank; non-ASCII bytes count as letters.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram with letters in its middle as a number, and the text it is from."""
    padded = pc.binary_join_element_wise("  ", pc.fill_null(texts, ""), "  ", "")
    data, bounds = flat(padded)
    letters = LETTERS[data]
    keys = letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24
    inside = (letters[1:-2] != 32) & (letters[2:-1] != 32)
    at = np.flatnonzero(inside)
    return keys[at], np.searchsorted(bounds, at, "right") - 1


@dataclass(frozen=True)
class LanguageFilter:
    """Languages by name, eight to a slice; ``masks[slice][position]`` has a bit for each of them."""

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray
    usual: str | None


def positions(keys: np.ndarray, size: int) -> Iterator[np.ndarray]:
    shift = np.uint64(64 - int(size).bit_length() + 1)
    wide = keys.astype(np.uint64) + np.uint64(1)
    for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)[:HASHES]:
        yield (wide * np.uint64(factor)) >> shift


def learn_languages(documents: DataFrame) -> LanguageFilter:
    """A filter from the ``text`` and ``lang`` of labelled documents; rows without either are left out."""
    labelled = documents.select("text", "lang").dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for part in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                    keys, times = np.unique(grams(part)[0], return_counts=True)
                    if lang in seen:
                        keys, back = np.unique(np.concatenate([seen[lang][0], keys]), return_inverse=True)
                        times = np.bincount(back, np.concatenate([seen[lang][1], times]), len(keys)).astype(np.int64)
                    seen[lang] = keys, times
        for lang, (keys, times) in seen.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()),
                                              "gram": keys.astype(np.int64), "n": times.astype(np.int64)})

    counts = over_texts(labelled, count, "lang string, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    by_gram = counts.groupBy("gram").agg(F.collect_list(F.struct("lang", "n")).alias("uses"))
    totals = {r["lang"]: r["n"] for r in by_gram.select(F.explode("uses").alias("u")).groupBy("u.lang").agg(
        F.sum("u.n").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageFilter([], np.zeros((0, 1), np.uint8), np.zeros(0), None)
    total = F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(totals[lang]))])
    rates = F.transform("uses", lambda u: F.struct(u["lang"].alias("lang"), (u["n"] / total[u["lang"]]).alias("rate")))
    most = F.array_max(F.transform("rates", lambda u: u["rate"]))
    kept = (by_gram.select("gram", rates.alias("rates")).select("gram", most.alias("most"), F.explode("rates").alias("u"))
            .where(f"u.rate >= {MIN_RATE} and u.rate * {FOREIGN} >= most").select("gram", "u.lang").toPandas())
    size = 1 << max(10, int(16 * len(kept)).bit_length())
    masks = np.zeros((-(-len(languages) // 8), size), np.uint8)
    for i, lang in enumerate(languages):
        for at in positions(kept["gram"][kept["lang"] == lang].to_numpy(), size):
            masks[i // 8, at] |= np.uint8(1 << i % 8)
    filled = np.array([(masks[i // 8] >> (i % 8) & 1).mean() for i in range(len(languages))])
    return LanguageFilter(languages, masks, filled ** HASHES, max(languages, key=lambda lang: totals[lang]))


def language(text: str | Column, model: LanguageFilter) -> Column:
    """The language of a text and its share of all corrected hits, ``struct<lang, score>``.

    Null texts and texts without a letter are ``und`` with score 0. A text
    without a single hit gets the most common language with score 0.
    """
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)

    def judge(texts: pa.Array) -> pa.Array:
        keys, owner = grams(texts)
        n = len(texts)
        hits = np.zeros((n, 8 * len(model.masks)))
        for s, masks in enumerate(model.masks):
            found = np.uint8(255)
            for at in positions(keys, masks.size):
                found = found & masks[at]
            seen = np.bincount(owner * 256 + found, minlength=256 * n).reshape(n, 256)
            hits[:, 8 * s:8 * s + 8] = seen @ bits
        chance = model.false_positives
        total = np.bincount(owner, minlength=n)[:, None]
        true = np.maximum((hits[:, :len(model.languages)] - total * chance) / np.maximum(1 - chance, 1e-9), 0)
        spoken = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        names, scores = [], []
        for own, letters in zip(true, spoken):
            best = int(own.argmax()) if len(own) else -1
            if not letters or best < 0:
                names.append(UNDETERMINED), scores.append(0.0)
            elif own[best] <= 0:
                names.append(model.usual), scores.append(0.0)
            else:
                names.append(model.languages[best]), scores.append(float(own[best] / own.sum()))
        return struct({"lang": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())})

    return text_udf(judge, "struct<lang string, score double>")(text)
