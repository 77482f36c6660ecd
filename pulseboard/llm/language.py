"""Language identification by compression.

Each language has a dictionary of its own raw text.  A text is compressed
against every dictionary; the language whose dictionary leaves the fewest
bytes is the prediction.  Case is ignored: capitals say little about language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.folds import fold
from pulseboard.llm.storage import read_table

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 64
DICTIONARY_BYTES = 64 << 10
PIECE_BYTES = 1024
LEVEL = 6
LETTER = regex.compile(r"\p{L}")


def language_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw text per language from rows (doc_id, text, lang).

    The sample is bounded: for each language one document of each of
    ``DOCS_PER_LANGUAGE`` hash classes, short ones first, and at most
    ``DICTIONARY_BYTES`` of their text.  Rows with a null text or language
    teach nothing.
    """
    order = F.struct(F.length("text") > 8192, F.xxhash64("doc_id", "text"))
    sample = (labelled.where("text IS NOT NULL AND text <> '' AND lang IS NOT NULL")
              .groupBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(DOCS_PER_LANGUAGE)).alias("part"))
              .agg(F.min_by("text", order).alias("text"))
              .select("lang", "part", F.substring("text", 1, DICTIONARY_BYTES).alias("text")))
    texts: dict[str, list[bytes]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r.lang, r.part)):
        texts.setdefault(row.lang, []).append(row.text.lower().encode())
    share = {lang: DICTIONARY_BYTES // len(parts) for lang, parts in texts.items()}
    return {lang: b"\n".join(p[:max(share[lang], 1024)] for p in parts)[:DICTIONARY_BYTES] for lang, parts in texts.items()}


def predict(texts: list[str | None], dictionaries: dict[str, bytes], margin: float) -> list[tuple[str, float, bool]]:
    """Language, confidence in [0, 1] and whether the margin is wide enough."""
    names = sorted(dictionaries)
    coders = []
    for name in names:
        known = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False))
    out = []
    for text in texts:
        if not names or text is None or not LETTER.search(text):
            out.append((UNKNOWN, 0.0, False))
            continue
        raw = text.lower().encode()
        pieces = [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
        sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in coders], float)
        best = int(sizes.argmin())
        rivals = np.delete(sizes, best)
        gap = (rivals.min() - sizes[best]) / rivals.min() if len(rivals) else 1.0
        out.append((names[best], float(1 / np.exp(np.maximum(sizes[best] - sizes, -700)).sum()), bool(gap >= margin)))
    return out


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.01) -> DataFrame:
    """Add lang_pred, score and confident to (doc_id, text, ...) rows; text is dropped.

    The whole text counts, in pieces that each meet a fresh dictionary.  Texts
    that are null or hold no letter are ``und`` with score 0.  ``confident`` is
    false where the best two languages are within ``margin`` of each other;
    callers that want rejection filter on it.  Ties go to the first name.
    """
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "confident")]
    schema = docs.select(kept).schema.add("lang_pred", "string").add("score", "double").add("confident", "boolean")
    shipped = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = predict(batch.column("text").to_pylist(), shipped.value, margin)
            lang, score, sure = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(sure, pa.bool_())],
                names=[*kept, "lang_pred", "score", "confident"])

    return docs.select(*kept, "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with a third of them held out."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    known = language_dictionaries(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), known)
