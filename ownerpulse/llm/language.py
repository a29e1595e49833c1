"""Language identification by prediction by partial matching.

Each language gets a tree of byte contexts of up to three bytes.  A byte is
coded in its longest known context; when that context has never been followed
by the byte, an escape is coded (method C: an escape weighs as much as the
number of different bytes seen there) and the next shorter context is tried,
down to a flat code of eight bits.  The statistics are frozen after fitting, so
the exact code length of a byte depends on the last four bytes only and is
tabulated once.  The language that codes a text in the fewest bits is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownerpulse.llm.batches import map_texts

UNDETERMINED = "und"
_ORDER = 3  # bytes of context
_MASKS = [0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF]
_SLICE = 1 << 19  # bytes coded at once, so that a very long text needs no more memory than a short one


@dataclass(frozen=True)
class ContextModel:
    """Code lengths in bits per language, by the last bytes of a text.

    ``grams[n]`` holds sorted n-byte strings and the cost of their last byte;
    ``escapes[n]`` holds contexts of n - 1 bytes and the cost of leaving them.
    """

    languages: tuple[str, ...]
    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    escapes: dict[int, tuple[np.ndarray, np.ndarray]]

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(text), _SLICE):
            total += self._bits(windows(text, start, start + _SLICE))
        return total

    def _bits(self, window: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.languages))
        for n in range(_ORDER + 1, 0, -1):
            at, known = _find(self.grams[n][0], window & np.uint32(_MASKS[n]))
            total += self.grams[n][1][at[known]].sum(axis=0, dtype=np.float64)
            window = window[~known]
            if not len(window):
                return total
            at, known = _find(self.escapes[n][0], (window >> np.uint32(8)) & np.uint32(_MASKS[n - 1]))
            total += self.escapes[n][1][at[known]].sum(axis=0, dtype=np.float64)
        return total + 8.0 * len(window)


def windows(text: bytes, start: int, end: int) -> np.ndarray:
    """For each byte in a range, it and the three bytes before it as one integer; line feeds precede the text."""
    before = text[max(0, start - _ORDER) : start].rjust(_ORDER, b"\n")
    b = np.frombuffer(before + text[start:end], np.uint8).astype(np.uint32)
    return (b[:-3] << np.uint32(24)) | (b[1:-2] << np.uint32(16)) | (b[2:-1] << np.uint32(8)) | b[3:]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def build_model(languages: list[str], language: np.ndarray, window: np.ndarray, count: np.ndarray) -> ContextModel:
    """Tabulate code lengths from counts of four-byte windows per language (an index into ``languages``)."""
    grams: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    escapes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    shape = len(languages)
    shorter_keys, shorter_bits = np.zeros(1, np.uint32), np.full((1, shape), 8.0)
    for n in range(1, _ORDER + 2):
        keys, at = np.unique(window & np.uint32(_MASKS[n]), return_inverse=True)
        counts = np.zeros((len(keys), shape))
        np.add.at(counts, (at, language), count)
        contexts, of_key = np.unique(keys >> np.uint32(8), return_inverse=True)
        total, distinct = np.zeros((len(contexts), shape)), np.zeros((len(contexts), shape))
        np.add.at(total, of_key, counts)
        np.add.at(distinct, of_key, counts > 0)
        room = np.maximum(total + distinct, 1)
        leave = np.where(total > 0, -np.log2(np.maximum(distinct, 1) / room), 0.0)
        below = shorter_bits[np.searchsorted(shorter_keys, keys & np.uint32(_MASKS[n - 1]))]
        bits = np.where(counts > 0, -np.log2(np.maximum(counts, 1) / room[of_key]), leave[of_key] + below)
        grams[n], escapes[n] = (keys, bits.astype(np.float32)), (contexts, leave.astype(np.float32))
        shorter_keys, shorter_bits = keys, bits
    return ContextModel(tuple(languages), grams, escapes)


def fit(labelled: DataFrame, key: str, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 400) -> ContextModel | None:
    """Fit on about ``rows_per_language`` whole texts of each language, chosen by a hash of ``key``.

    The bound keeps the model, which every task reads, at a few megabytes for
    any amount of input.  Rows with null text or language are ignored; None is
    returned when nothing is left.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    grain = 1 << 40
    limits = F.create_map(*[F.lit(x) for name in languages for x in (name, min(grain, grain * rows_per_language // sizes[name]))])
    sample = rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(grain)) < limits[F.col(lang_col)])
    number = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])

    def counted():
        def of_text(text: bytes) -> tuple:
            found, n = np.unique(windows(text, 0, len(text)), return_counts=True)
            return (found.astype(np.int64).tolist(), n.tolist())

        return of_text

    grams = map_texts(sample.select(number[F.col(lang_col)].alias("language"), F.col(text_col).alias("text")), "text", counted, "window array<bigint>, n array<bigint>")
    counts = (
        grams.select("language", F.explode(F.arrays_zip("window", "n")).alias("w"))
        .groupBy("language", F.col("w.window").alias("window"))
        .agg(F.sum("w.n").alias("n"))
        .toArrow()
    )
    if not counts.num_rows:
        return None
    language, window, n = (counts[c].to_numpy() for c in ("language", "window", "n"))
    return build_model(languages, language.astype(np.int64), window.astype(np.uint32), n.astype(np.float64))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(df: DataFrame, model: ContextModel | None, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``score`` is the language's share of the total probability that all
    languages give the text.  A text that is null or has no letter, and every
    text when the model is None, gets ``und`` with score 0; ties go to the
    language that sorts first.  Repeated rows are predicted alike.
    """

    def scorer():
        def of_text(text: bytes | None) -> tuple:
            if not text or model is None:
                return UNDETERMINED, 0.0, None
            bits = model.code_lengths(text)
            best = int(bits.argmin())
            return model.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()), float(bits[best] / len(text))

        return of_text

    marked = df.withColumn("_letter", has_letter(F.col(text_col)))
    out = map_texts(marked, text_col, scorer, "_lang string, _score double, _bits double")
    lang = F.when(F.col("_letter"), F.col("_lang")).otherwise(UNDETERMINED)
    return out.select(
        *[c for c in df.columns if c not in (text_col, "lang_pred", "score", "bits_per_byte")],
        lang.alias("lang_pred"),
        F.when(F.col("_letter"), F.col("_score")).otherwise(0.0).alias("score"),
        F.col("_bits").alias("bits_per_byte"),
    )
