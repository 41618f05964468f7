"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts share. It
is normalized so that each text has a self-similarity of 1. A few *landmark* texts per language form the model's basis
(the Nyström method, Williams and Seeger, 2001). A one-vs-rest regression is fitted for each language.

Executors compute kernel rows for batches of texts by matrix multiplication and accumulate the normal equations. Only
the landmark n-grams and those equations, whose size is fixed by the landmarks, are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm import batches
from farebox.llm.corpus import draw
from farebox.workspace import ScratchDir, scratch

UNDETERMINED = "und"
MAX_LANDMARKS = 4096

_HASH_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATMUL_BATCH_SIZE = 32


def ngram_presence(texts: list[str], max_ngram_length: int) -> np.ndarray:
    """Return a boolean matrix of hashed n-grams, one row per text. Texts are lowercased and padded with spaces."""
    presence = np.zeros((len(texts), 1 << _HASH_BITS), bool)
    for row, text in zip(presence, texts):
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        ngram_hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(max_ngram_length):
            ngram_hashes = (ngram_hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
            row[(ngram_hashes >> (32 - _HASH_BITS)).astype(np.intp)] = True
    return presence


@dataclass(frozen=True)
class KernelBasis:
    """Vectors in the kernel's feature space, stored as matrix columns with one row per n-gram hash in ``grams``."""

    longest_ngram: int
    grams: np.ndarray
    vectors: np.ndarray

    def products(self, texts: pa.Array) -> np.ndarray:
        """Return the kernel matrix between ``texts`` and the basis vectors."""
        rows = []
        for start in range(0, len(texts), _MATMUL_BATCH_SIZE):
            presence = ngram_presence(
                texts[start : start + _MATMUL_BATCH_SIZE].to_pylist(),
                self.longest_ngram,
            )
            norms = np.sqrt([np.count_nonzero(row) for row in presence])
            rows.append(
                presence.take(self.grams, axis=1).astype(np.float32)
                @ self.vectors
                / norms[:, None]
            )
        return np.concatenate(rows)


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest language classifier. Each regression is a weighted sum of landmarks, precomputed as one vector."""

    languages: list[str]
    regressions: KernelBasis | None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and ``score``, the highest regression output clipped to [0, 1].

        Predictions depend only on the full ``text``, so duplicate rows are kept and get the same result; other columns
        pass through. Null texts, texts with no letters, and all texts if the model has no languages get ``und`` with
        score 0. Ties are broken alphabetically.
        """
        languages = np.array([*self.languages, UNDETERMINED], object)
        basis_fields = self.regressions and vars(self.regressions)
        get_regressions = batches.broadcast_per_worker(
            docs.sparkSession, basis_fields, lambda data: data and KernelBasis(**data)
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            lang_indices = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            valid_idx = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}"))
            if len(valid_idx) and get_regressions():
                raw_scores = get_regressions().products(texts.take(valid_idx))
                lang_indices[valid_idx], scores[valid_idx] = raw_scores.argmax(
                    axis=1
                ), raw_scores.max(axis=1).clip(0, 1)
            return pa.StructArray.from_arrays(
                [pa.array(languages[lang_indices]), pa.array(scores)], ["lang", "score"]
            )

        predictions = docs.withColumn(
            "lang_pred",
            batches.map_text_batches(
                predict_batch, "struct<lang: string, score: double>"
            ),
        )
        return predictions.withColumns(
            {"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")}
        )


def train_language_model(
    docs: DataFrame,
    examples_per_language: int = 5000,
    landmarks_per_language: int = 48,
    max_ngram_length: int = 4,
    reg_param: float = 0.05,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, hash-sampling about ``examples_per_language`` full texts per language.

    Rows with a null language or no letters are ignored, and examples are deduplicated. Every language is included,
    however rare. Raises ``ValueError`` if that would require more than ``MAX_LANDMARKS`` landmarks in total.
    """
    labelled = docs.select(
        batches.sanitize_text("text").alias("text"), F.col("lang").cast("string")
    )
    with scratch(docs.sparkSession) as work:
        valid_docs = labelled.filter(
            F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
        )
        languages, examples = _sample_examples(
            valid_docs,
            examples_per_language,
            MAX_LANDMARKS // landmarks_per_language,
            work,
        )
        if not languages:
            return LanguageModel([], None)
        landmarks = _select_landmarks(
            examples, landmarks_per_language, max_ngram_length
        )
        gram_matrix, targets = _compute_normal_equations(examples, landmarks, languages)
    penalty = reg_param * (landmarks.vectors.T @ landmarks.vectors)
    coefficients = np.linalg.lstsq(gram_matrix + penalty, targets, rcond=1e-10)[
        0
    ].astype(np.float32)
    return LanguageModel(
        languages,
        KernelBasis(
            max_ngram_length, landmarks.grams, landmarks.vectors @ coefficients
        ),
    )


def _sample_examples(
    docs: DataFrame, per_language: int, max_languages: int, work: ScratchDir
) -> tuple[list[str], DataFrame]:
    """Materialize a sample stratified by language. ``rank`` is a text's approximate hash rank within its language."""
    hashed = docs.withColumn("draw", draw("text"))
    agg_exprs = [
        F.approx_count_distinct("draw").alias("texts"),
        F.min("draw").alias("least"),
    ]
    lang_stats = work.keep(hashed.groupBy("lang").agg(*agg_exprs))
    languages = sorted(row.lang for row in lang_stats.take(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; give each fewer landmarks"
        )
    ranked = hashed.join(F.broadcast(lang_stats), "lang").selectExpr(
        "lang", "text", "(draw - least) * texts AS rank"
    )
    return languages, work.keep(ranked.filter(F.col("rank") < per_language).distinct())


def _select_landmarks(
    examples: DataFrame, per_language: int, max_ngram_length: int
) -> KernelBasis:
    """Select the first examples of each language by ``rank`` and return them as unit vectors."""

    def pack_ngram_bits(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(ngram_presence([text], max_ngram_length)).tobytes()
                for text in texts.to_pylist()
            ]
        )

    row_num = F.row_number().over(Window.partitionBy("lang").orderBy("rank", "text"))
    candidates = examples.filter(F.col("rank") < 4 * per_language).withColumn(
        "place", row_num
    )
    selected = candidates.filter(F.col("place") <= per_language).select(
        batches.map_text_batches(pack_ngram_bits, "binary")
    )
    bitmaps = np.stack(
        [np.frombuffer(row, np.uint8) for (row,) in sorted(selected.collect())]
    )
    ngram_hashes = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bitmaps)))
    vectors = np.stack(
        [np.unpackbits(row)[ngram_hashes] for row in bitmaps], axis=1
    ).astype(np.float32)
    return KernelBasis(
        max_ngram_length, ngram_hashes, vectors / np.sqrt(vectors.sum(axis=0))
    )


def _compute_normal_equations(
    examples: DataFrame, landmarks: KernelBasis, languages: list[str]
) -> list[np.ndarray]:
    """Return K'K and K'Y, where K is the example-landmark kernel matrix and Y holds the one-hot language labels."""
    broadcast_landmarks = examples.sparkSession.sparkContext.broadcast(vars(landmarks))
    partial_sums = examples.mapInArrow(
        partial(_compute_partial_sums, broadcast_landmarks, languages),
        "cell long, term double",
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("term").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    broadcast_landmarks.unpersist()
    num_landmarks = landmarks.vectors.shape[1]
    return np.hsplit(
        totals["total"].to_numpy().reshape(num_landmarks, -1), [num_landmarks]
    )


def _compute_partial_sums(
    shipped: Broadcast, languages: list[str], rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    landmarks = KernelBasis(**shipped.value)
    total = None
    for batch in rows:
        kernel_matrix = landmarks.products(batch["text"])
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ]
        batch_sum = kernel_matrix.T @ np.hstack([kernel_matrix, targets])
        total = batch_sum if total is None else total + batch_sum
    if total is not None:
        yield pa.record_batch({"cell": np.arange(total.size), "term": total.ravel()})
