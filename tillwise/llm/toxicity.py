"""Toxicity classification with multiple-instance learning: sentences are scored using only document-level labels.

Features (cues) are words and word prefixes. A sentence's toxicity probability is 0 without cues and follows a logistic
curve in their total weight. Documents are scored with a noisy-OR over their sentences, plus a small leak term for
toxicity that the cues miss. Fitting to document labels attributes toxicity to sentences that occur in toxic documents
but not in clean ones. Benign text, regardless of length, neither dilutes nor inflates the score.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import ModelError
from tillwise.llm.documents import doc_id, text_bytes
from tillwise.llm.ordering import sample_by_hash
from tillwise.llm.tasks import Batches, rows_to_batch, slice_batches, map_batches
from tillwise.operators.array_sums import sum_batches
from tillwise.operators.bounded import hint_sort_merge_join
from tillwise.sources.storage import Location, read_report, write_report
from tillwise.sources.tables import staged

SENTENCE_PATTERN = re.compile(r"[^\s.!?](?:[^.!?\n]++|[.!?]++(?=\w))*+[.!?]*+")
WORD_PATTERN = re.compile(r"\w+")
STEM_LENGTHS = (4, 5, 6)
MAX_CACHED_WORDS = 200_000
# Train on the driver up to this many cues across all distinct sentences; above it, compute gradients on the executors.
MAX_GATHERED_CUES = 5_000_000
MIN_LOG_ODDS = -20.0
MODEL_REPORT = "toxicity_model"

_CUE_COUNTS_SCHEMA = pa.schema(
    {"cue": pa.string(), "n_toxic": pa.int64(), "n_clean": pa.int64()}
)
_SENTENCE_TYPE = pa.struct(
    {"cues": pa.list_(pa.struct({"cue": pa.int32(), "n": pa.int32()})), "n": pa.int32()}
)
_BAG_SCHEMA = pa.schema({"toxic": pa.bool_(), "sentences": pa.list_(_SENTENCE_TYPE)})
_OFFENDING_SENTENCE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "offending_sentences": pa.list_(_OFFENDING_SENTENCE_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. At most ``max_documents`` labelled documents are sampled with ``seed``, untruncated.

    A cue is selected if it is at least ``min_lift`` times as frequent in toxic documents as in clean ones and its
    G statistic is at least ``min_evidence``. ``sparsity`` is the L1 penalty on the weights, and ``bias`` is the fixed
    intercept of the logistic function.
    """

    max_documents: int = 40_000
    min_lift: float = 3.0
    min_evidence: float = 8.0
    sparsity: float = 0.5
    bias: float = -6.0
    n_steps: int = 400
    seed: int = 42


DEFAULT_TOXICITY_TRAINING_CONFIG = ToxicityTrainingConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR classifier with per-cue ``weights``, a sentence intercept ``bias`` and baseline log-odds ``leak``."""

    weights: Mapping[str, float]
    bias: float
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: ToxicityTrainingConfig = DEFAULT_TOXICITY_TRAINING_CONFIG,
    ) -> "ToxicityModel":
        """Train on the texts in ``docs`` and on ``labels``, which has a ``toxic`` flag (1 or 0) per ``doc_id``.

        Null labels, null ids and labels without a matching document are ignored. Texts are deduplicated, and
        conflicting labels resolve to toxic. If no cue separates the classes, for example when one class is missing,
        all texts score near 0. Texts are never truncated.
        """
        examples = _sample_training_examples(docs, labels, config)
        cues, g_stats = _select_cues(examples, config)
        if not cues:
            return cls({}, config.bias, MIN_LOG_ODDS)
        *weights, leak = _fit_noisy_or(_build_bags(examples, cues), g_stats, config)
        return cls(
            {cue: weight for cue, weight in zip(cues, weights, strict=True) if weight},
            config.bias,
            leak,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> "ToxicityModel":
        """Load a model written to ``folder`` by ``save``."""
        fields = read_report(spark, folder, MODEL_REPORT)
        if fields is None:
            raise ModelError(f"no toxicity model in {folder}")
        return cls(**fields)

    def save(self, spark: SparkSession, folder: Location) -> None:
        """Write the model to ``folder`` as human-readable JSON."""
        write_report(spark, folder, MODEL_REPORT, asdict(self))

    def score(self, docs: DataFrame, sentence_threshold: float = 0.3) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and ``offending_sentences`` for each row, without a shuffle.

        Offending sentences score at least ``sentence_threshold`` and are reported as zero-based, end-exclusive code
        point offsets. The score depends only on the text, which is never truncated. Null and empty texts get the leak
        probability. Duplicate rows and rows with null ids are preserved.
        """

        def score_batches(batches: Batches) -> Batches:
            @lru_cache(MAX_CACHED_WORDS)
            def get_word_weight(word: str) -> float:
                return sum([self.weights.get(cue, 0.0) for cue in _extract_cues(word)])

            for batch in slice_batches(batches):
                results = [
                    self._judge(text, get_word_weight, sentence_threshold)
                    for text in _decode_texts(batch)
                ]
                yield pa.record_batch(
                    [batch["doc_id"], *map(list, zip(*results, strict=True))],
                    schema=_SCORE_SCHEMA,
                )

        return map_batches(
            docs.select(doc_id(), text_bytes()), score_batches, _SCORE_SCHEMA
        )

    def _judge(
        self, text: str, weight_fn: Callable[[str], float], threshold: float
    ) -> tuple[float, list[tuple]]:
        total_hazard = _hazard(self.leak)
        base_hazard = _hazard(self.bias)
        offending_sentences = []
        for sentence in SENTENCE_PATTERN.finditer(text):
            hazard = (
                _hazard(self.bias + sum(map(weight_fn, _words(sentence[0]))))
                - base_hazard
            )
            total_hazard += hazard
            if (score := -math.expm1(-hazard)) >= threshold:
                offending_sentences.append((*sentence.span(), score))
        return -math.expm1(-total_hazard), offending_sentences


def _hazard(log_odds: float) -> float:
    """Compute ``-log(1 - p)`` (the softplus of the log-odds), which is additive under a noisy-OR."""
    return max(log_odds, 0.0) + math.log1p(math.exp(-abs(log_odds)))


def _decode_texts(batch: pa.RecordBatch) -> Iterator[str]:
    return (text.decode() for text in batch["text"].to_pylist())


def _words(text: str) -> list[str]:
    return WORD_PATTERN.findall(text.lower())


def _extract_cues(word: str) -> list[str]:
    return [
        word,
        *[f"{word[:length]}-" for length in STEM_LENGTHS if length <= len(word)],
    ]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    """Sample labelled documents and deduplicate them by text. Only the sampled labels are broadcast."""
    doc_labels = (
        labels.select(doc_id(), (F.col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(
            hint_sort_merge_join(docs.select(doc_id()).distinct()),
            "doc_id",
            "left_semi",
        )
    )
    doc_labels = staged(doc_labels, "labels")
    sample = staged(
        sample_by_hash(
            doc_labels, "doc_id", config.max_documents, doc_labels.count(), config.seed
        ),
        "drawn-labels",
    )
    labelled_docs = docs.select(doc_id(), text_bytes()).join(
        F.broadcast(sample), "doc_id"
    )
    return staged(
        labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic")), "examples"
    )


def _select_cues(
    examples: DataFrame, config: ToxicityTrainingConfig
) -> tuple[list[str], np.ndarray]:
    """Return the cues most strongly associated with toxic documents, and their G statistics."""

    def count_cues(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            counts = {True: Counter(), False: Counter()}
            for text, toxic in zip(
                _decode_texts(batch), batch["toxic"].to_pylist(), strict=True
            ):
                counts[toxic].update(
                    set(chain.from_iterable(map(_extract_cues, set(_words(text)))))
                )
            cues = list(counts[True].keys() | counts[False].keys())
            columns = [
                [counts[toxic].get(cue, 0) for cue in cues] for toxic in (True, False)
            ]
            yield pa.record_batch([cues, *columns], schema=_CUE_COUNTS_SCHEMA)

    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not (n_toxic and n_clean):
        return [], np.empty(0)
    pooled_rate = (F.col("n_toxic") + F.col("n_clean")) / (n_toxic + n_clean)
    g_stat = 2 * sum(
        F.when(
            F.col(count_col) > 0,
            F.col(count_col) * F.log(F.col(count_col) / (pooled_rate * n_docs)),
        ).otherwise(0.0)
        for count_col, n_docs in (("n_toxic", n_toxic), ("n_clean", n_clean))
    )
    selected = (
        map_batches(examples, count_cues, _CUE_COUNTS_SCHEMA)
        .groupBy("cue")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        .filter(
            F.col("n_toxic") / n_toxic >= config.min_lift * F.col("n_clean") / n_clean
        )
        .select("cue", g_stat.alias("evidence"))
        .filter(F.col("evidence") >= config.min_evidence)
        .toArrow()
        .sort_by([("evidence", "descending"), ("cue", "ascending")])
    )
    return selected["cue"].to_pylist(), selected["evidence"].to_numpy()


def _build_bags(examples: DataFrame, cues: list[str]) -> DataFrame:
    """Encode each example as its label and a bag of sentences with cues. Repeated cues and sentences become counts."""
    cue_to_id = {cue: cue_id for cue_id, cue in enumerate(cues)}

    def encode_batches(batches: Batches) -> Batches:
        @lru_cache(MAX_CACHED_WORDS)
        def get_cue_ids(word: str) -> tuple[int, ...]:
            return tuple(
                [cue_to_id[cue] for cue in _extract_cues(word) if cue in cue_to_id]
            )

        for batch in slice_batches(batches):
            bags = []
            for text, toxic in zip(
                _decode_texts(batch), batch["toxic"].to_pylist(), strict=True
            ):
                encoded = (
                    sorted(chain.from_iterable(map(get_cue_ids, _words(sentence))))
                    for sentence in SENTENCE_PATTERN.findall(text)
                )
                sentence_counts = Counter(
                    tuple(Counter(cue_ids).items()) for cue_ids in encoded if cue_ids
                )
                bags.append((toxic, list(sentence_counts.items())))
            yield rows_to_batch(bags, _BAG_SCHEMA)

    return staged(map_batches(examples, encode_batches, _BAG_SCHEMA), "bags")


def loss_gradient(bags: pa.RecordBatch, values: np.ndarray, bias: float) -> np.ndarray:
    """Compute a batch's negative log-likelihood gradient with respect to ``values`` (cue weights, then the leak)."""
    cues, n_sentences = bags["sentences"].flatten().flatten()
    cue_ids, cue_counts = (column.to_numpy() for column in cues.flatten().flatten())
    doc_idx, sentence_idx = (
        lists.value_parent_indices().to_numpy() for lists in (bags["sentences"], cues)
    )
    sentence_counts = n_sentences.to_numpy()
    leak_hazard = _hazard(values[-1])

    hazards = np.logaddexp(
        0, bias + np.bincount(sentence_idx, cue_counts * values[cue_ids], len(cues))
    )
    doc_hazards = leak_hazard + np.bincount(
        doc_idx, sentence_counts * (hazards - _hazard(bias)), len(bags)
    )
    doc_grad = np.where(
        bags["toxic"].to_numpy(zero_copy_only=False),
        np.exp(-doc_hazards) / np.expm1(-doc_hazards),
        1.0,
    )
    sentence_grad = doc_grad[doc_idx] * sentence_counts * -np.expm1(-hazards)
    weight_grad = np.bincount(
        cue_ids, cue_counts * sentence_grad[sentence_idx], len(values) - 1
    )
    return np.append(weight_grad, doc_grad.sum() * -math.expm1(-leak_hazard))


def _make_gradient_fn(
    bags: DataFrame, bias: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function computing ``loss_gradient`` over all bags. Data size only determines where it runs."""
    if (
        bags.agg(F.sum(F.size(F.flatten("sentences.cues")))).first()[0] or 0
    ) > MAX_GATHERED_CUES:
        return lambda values: sum_batches(
            bags, partial(loss_gradient, values=values, bias=bias), values.shape
        )
    # Sort so that the floating-point sums, and therefore the model, are deterministic across runs.
    collected = (
        bags.withColumn("order", F.xxhash64(F.to_json(F.struct("*"))))
        .toArrow()
        .sort_by("order")
    )
    return partial(loss_gradient, collected.combine_chunks().to_batches()[0], bias=bias)


def _fit_noisy_or(
    bags: DataFrame, g_stats: np.ndarray, config: ToxicityTrainingConfig
) -> list[float]:
    """Maximise the L1-penalised likelihood with projected Adam and return the cue weights followed by the leak.

    Weights are constrained to be non-negative, so benign words cannot offset toxic ones. Cues with a higher G statistic
    get a higher learning rate, so they are fitted before words that co-occur by chance.
    """
    gradient_fn = _make_gradient_fn(bags, config.bias)
    toxic_rate = bags.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    params = np.append(np.zeros(len(g_stats)), math.log(toxic_rate / 10))
    l1_penalties = np.append(np.full(len(g_stats), config.sparsity), 0.0)
    lower_bounds = np.append(np.zeros(len(g_stats)), MIN_LOG_ODDS)
    learning_rates = 0.3 * np.append(np.sqrt(g_stats / g_stats.max(initial=1.0)), 1.0)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, config.n_steps + 1):
        grad = gradient_fn(params) + l1_penalties
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params = np.maximum(
            params - learning_rates * (1 - step / config.n_steps) * update, lower_bounds
        )
    return params.tolist()
