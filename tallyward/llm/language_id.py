"""Language identification using error-correcting output codes.

Each language has a codeword (Dietterich and Bakiri, 1995). For each bit, a logistic regression on
hashed character n-grams separates the languages with that bit set from the rest. A text is assigned
the language whose codeword is nearest to the classifiers' margins under loss-weighted decoding
(Escalera, Pujol and Radeva, 2010), so the prediction tolerates a few misclassified bits.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.logic import ColumnOrName
from tallyward.llm.batches import limit_arrow_batch_size, iter_chunks
from tallyward.llm.text import indexes, let, null_to_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_NGRAM_LENGTH = 5
HASH_BITS = 18
EXAMPLE_WORDS = 12
EXAMPLE_CHARS = 160
PREDICTION_SCHEMA = "lang string, score double, runner_up string, ambiguous boolean"

_EXAMPLES_PER_DOCUMENT = (4, 64)
_EPOCHS, _BATCH, _LEARNING_RATE = 3, 256, 0.3
_BLOCK_SIZE = 2**15
_NON_LETTER_BYTES = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_NON_LETTER_TO_SPACE = bytes.maketrans(_NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A model with one codeword per language and one linear classifier per bit.

    Attributes:
        languages: the sorted language labels.
        code: the language-by-bit code matrix, with entries of +1 or -1.
        weights: classifier weights by n-gram bucket and bit; positive values favour +1.
        trust: decoding weights by language and bit; each row sums to 1.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's margins into per-language probabilities."""
        losses = [np.logaddexp(0, -sign * margins.astype(float)) for sign in (1, -1)]
        bit_weights = [self.trust * (self.code == sign) for sign in (1, -1)]
        distance = (
            losses[0] @ bit_weights[0].T + losses[1] @ bit_weights[1].T
        ) * self.code.shape[1]
        # The bits separating two languages all come from the same text, so scale them to count once.
        odds = np.exp(
            (distance.min(axis=1, keepdims=True) - distance) / separation(self.code)
        )
        return odds / odds.sum(axis=1, keepdims=True)


def fit(labelled_docs: DataFrame, max_examples: int = 60_000) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns of ``labelled_docs``.

    The classifiers are fitted on at most ``max_examples`` passages, each of up to
    ``EXAMPLE_WORDS`` words and ``EXAMPLE_CHARS`` characters, sampled by hash from anywhere in the
    texts. Rare languages are oversampled. Neither the sample nor the model depends on row order or
    partitioning. Rows with no label or no letters are ignored.
    """
    examples = _sample_training_examples(labelled_docs, max_examples).toArrow()
    languages, labels = np.unique(
        np.array(examples["lang"].to_pylist(), object), return_inverse=True
    )
    passages = examples["passage"].to_pylist()
    code = generate_codewords(len(languages))
    weights = _train(passages, code[labels])
    is_correct = _compute_margins(passages, weights) * code[labels] > 0
    bit_weights = np.ones(code.shape)
    np.add.at(bit_weights, labels, is_correct)
    return LanguageModel(
        languages.tolist(),
        code,
        weights,
        bit_weights / bit_weights.sum(axis=1, keepdims=True),
    )


def predict_language(
    model: LanguageModel, text: ColumnOrName = "text", min_score_gap: float = 0.1
) -> Column:
    """Predict a full text's language as ``lang``, ``score``, ``runner_up`` and ``ambiguous``.

    The score is a probability. A prediction is ambiguous if it leads the runner-up by less than
    ``min_score_gap``; ties resolve to the first label. The result is ``und`` with score 0 if the
    text is null or has no letters, or if the model has no languages. Only the text is used as input.
    """
    limit_arrow_batch_size(SparkSession.active())
    # The broadcast is bounded: 2**HASH_BITS weights per bit, and 100 bits at MAX_LANGUAGES.
    broadcast_model = SparkSession.active().sparkContext.broadcast(vars(model))

    def build_prediction(languages: list[str], content: str, probs: np.ndarray) -> dict:
        if not languages or not any(map(str.isalpha, content)):
            return {
                "lang": UNDETERMINED,
                "score": 0.0,
                "runner_up": None,
                "ambiguous": False,
            }
        best, *others = np.argsort(-probs, kind="stable")[:2]
        return {
            "lang": languages[best],
            "score": probs[best],
            "runner_up": languages[others[0]] if others else None,
            "ambiguous": any(
                probs[best] - probs[other] < min_score_gap for other in others
            ),
        }

    @F.arrow_udf(PREDICTION_SCHEMA)
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        fields = {
            "lang": "string",
            "score": "double",
            "runner_up": "string",
            "ambiguous": "bool",
        }
        for texts in iter_chunks(batches):
            margins = _compute_margins(texts, local_model.weights)
            probs = local_model.decode(margins) if local_model.languages else margins
            predictions = [
                build_prediction(local_model.languages, *pair)
                for pair in zip(texts, probs)
            ]
            yield pa.array(predictions, pa.struct(fields))

    return language(null_to_empty(text))


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Keep the rows with an unambiguous language prediction, preserving all columns.

    A model with no languages cannot classify anything, so only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter("text"))
    prediction = predict_language(model)
    return docs.filter((prediction.score > 0) & ~prediction.ambiguous)


def generate_codewords(n_languages: int) -> np.ndarray:
    """Generate a +1/-1 code matrix with one well-separated row per language.

    Up to five languages use an exhaustive code, with one bit per binary split. Larger sets use the
    best of many random codes of ``10 * log2(n_languages)`` bits (Allwein, Schapire and Singer, 2000).
    """
    if n_languages <= 5:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 1 - 2 * (splits >> np.arange(n_languages)[:, None] & 1)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        1 - 2 * (np.arange(n_languages)[:, None] % 2),
        math.ceil(10 * math.log2(n_languages)),
    )
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(100)), key=separation
    )


def separation(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between codewords, or 1 if there are fewer than two."""
    distances = (code.shape[1] - code.astype(float) @ code.T) / 2
    return int(
        distances[np.triu_indices(len(code), 1)].min(initial=max(code.shape[1], 1))
    )


def _has_letter(col_name: str) -> Column:
    return F.col(col_name).rlike(r"\p{L}")


def _sample_training_examples(labelled_docs: DataFrame, max_examples: int) -> DataFrame:
    docs = labelled_docs.select("text", F.col("lang").cast("string"))
    docs = docs.filter(F.col("lang").isNotNull() & _has_letter("text"))
    doc_counts = dict(docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    total_weight = math.fsum(math.sqrt(n_docs) for n_docs in doc_counts.values())
    rates = F.lit(
        [
            max_examples / total_weight / math.sqrt(n_docs)
            for n_docs in doc_counts.values()
        ]
    )
    rate_by_lang = F.map_from_arrays(F.lit(list(doc_counts)), rates).cast(
        "map<string,double>"
    )
    target_per_doc = rate_by_lang[F.col("lang")]
    min_per_doc, max_per_doc = _EXAMPLES_PER_DOCUMENT
    n_passages = F.least(
        F.greatest(F.floor(target_per_doc), F.lit(min_per_doc)), F.lit(max_per_doc)
    ).cast("int")

    def sample_passages(words: Column) -> Column:
        def extract_passage(idx: Column) -> Column:
            size = F.pmod(F.hash("seed", idx), F.lit(EXAMPLE_WORDS)) + 1
            start = F.pmod(
                F.hash(idx, "seed"), F.greatest(F.size(words) - size + 1, F.lit(1))
            )
            return F.array_join(F.slice(words, start + 1, size), " ")[1:EXAMPLE_CHARS]

        return F.transform(indexes(n_passages), extract_passage)

    seeded_docs = docs.withColumn("seed", F.xxhash64("text"))
    sampled_docs = seeded_docs.filter(
        F.pmod("seed", F.lit(2**40)) / 2**40 < target_per_doc / min_per_doc
    )
    passage = F.explode(
        let(F.regexp_extract_all("text", F.lit(r"\S+"), 0), sample_passages)
    )
    # Duplicate texts yield identical passages, so deduplicate to count each only once.
    unique_passages = sampled_docs.select("lang", passage.alias("passage")).distinct()
    ordered = unique_passages.filter(_has_letter("passage")).orderBy(
        F.xxhash64("passage", "lang")
    )
    return ordered.limit(max_examples)


def _iter_ngram_blocks(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield hashed n-gram features in blocks of character positions.

    Each position has the buckets of the n-grams starting there (one row per n-gram length), its
    text index and its weight. The weights make margins grow with the square root of text length.
    """
    normalized = [
        b" ".join(text.lower().encode().translate(_NON_LETTER_TO_SPACE).split())
        for text in texts
    ]
    padded = [f" {text.decode()}{' ' * MAX_NGRAM_LENGTH}" for text in normalized]
    code_points = np.frombuffer(
        ("".join(padded) + " " * MAX_NGRAM_LENGTH).encode("utf-32-le"), "<u4"
    )
    lengths = np.array([len(text) for text in padded], np.int64)
    ends = np.cumsum(lengths)
    scale = (1 / np.sqrt(lengths - MAX_NGRAM_LENGTH)).astype(np.float32)
    for start in range(0, lengths.sum(), _BLOCK_SIZE):
        stop = min(start + _BLOCK_SIZE, ends[-1])
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(ends.clip(start, stop), prepend=start)
        )
        hashes = np.zeros(stop - start, np.uint32)
        buckets = []
        for step in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes + code_points[start + step : stop + step]
            ) * _HASH_MULTIPLIER
            buckets.append(hashes >> np.uint32(32 - HASH_BITS))
            hashes ^= hashes >> np.uint32(15)
        in_text = np.arange(start, stop) < ends[text_idx] - MAX_NGRAM_LENGTH
        yield np.array(buckets, np.intp), text_idx, scale[text_idx] * in_text


def _compute_margins(texts: Sequence[str], weights: np.ndarray) -> np.ndarray:
    margins = np.zeros((len(texts), weights.shape[1]))
    for buckets, text_idx, scale in _iter_ngram_blocks(texts):
        contributions = (
            sum(weights.take(row, axis=0) for row in buckets) * scale[:, None]
        )
        text_starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
        margins[text_idx[text_starts]] += np.add.reduceat(
            contributions, text_starts, axis=0, dtype=float
        )
    return margins


def _train(passages: Sequence[str], targets: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per column of ``targets`` using AdaGrad."""
    weights = np.zeros((2**HASH_BITS, targets.shape[1]), np.float32)
    grad_sq_sum = np.full(weights.shape, 1e-2, np.float32)
    batch_starts = range(0, len(passages), _BATCH)
    # Run more epochs on small samples to keep the number of update steps comparable.
    for _ in range(max(_EPOCHS, 40 // max(len(batch_starts), 1))):
        for start in batch_starts:
            batch = passages[start : start + _BATCH]
            batch_targets = targets[start : start + _BATCH]
            errors = batch_targets * np.exp(
                -np.logaddexp(0, batch_targets * _compute_margins(batch, weights))
            )
            for buckets, text_idx, scale in _iter_ngram_blocks(batch):
                active_buckets, bucket_idx = np.unique(
                    buckets.ravel(), return_inverse=True
                )
                for bit, error in enumerate(errors.T):
                    neg_grad = np.bincount(
                        bucket_idx, np.tile(error[text_idx] * scale, MAX_NGRAM_LENGTH)
                    )
                    grad_sq_sum[active_buckets, bit] += neg_grad**2
                    weights[active_buckets, bit] += (
                        _LEARNING_RATE
                        * neg_grad
                        / np.sqrt(grad_sq_sum[active_buckets, bit])
                    )
    return weights
