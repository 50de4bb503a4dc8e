"""Score texts with a log-bilinear language model trained on the corpus.

Each text is tokenized into words plus one end-of-sequence (EOS) token. Spark computes exact counts
for all training tokens. The most frequent words get their own embeddings; the rest share a *rare*
symbol, whose probability is split among them by count. The model is therefore a normalised
distribution over the full vocabulary plus one unknown word, regardless of vocabulary size.

Training runs for one epoch. In each round, every task trains a copy of the model on its partition,
and the parameters are then averaged (McDonald, Hall and Mann, 2010).

Only a bounded number of frequent words is broadcast. The rest of the vocabulary stays in a
DataFrame, and the few remaining tokens are looked up with a join.
"""

from copy import deepcopy
from dataclasses import dataclass
from math import log, log10, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from reelstrata.llm.arrays import run_offsets, concat_ranges, run_sums
from reelstrata.llm.log_bilinear import LogBilinear, Trainer
from reelstrata.llm.tasks import (
    Batches,
    apply_chunked_udf,
    iter_chunks,
    share,
    struct_array,
    total,
)
from reelstrata.llm.words import Words
from reelstrata.operators.joins import lookup
from reelstrata.sources.scratch import materialize

_RARE, _END, _FIRST_WORD = 0, 1, 2
# Use large chunks, since each one builds a hash table of frequent words or emits partial counts.
_LOOKUP_BYTES = 4 << 20
_COUNTING_BYTES = 16 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    Attributes:
        n_symbols: Maximum number of symbols with an embedding.
        n_frequent: Maximum number of words whose counts are broadcast. Affects scores only when
            below `n_symbols`.
        n_context: Number of preceding tokens in the context window.
        n_dimensions: Embedding size.
        n_rounds: Number of parameter averaging rounds. Each uses a disjoint subset of the texts.
        rate: AdaGrad learning rate for the first round.
    """

    n_symbols: int = 128**2
    n_frequent: int = 200_000
    n_context: int = 3
    n_dimensions: int = 16
    n_rounds: int = 3
    rate: float = 0.2


@dataclass(frozen=True)
class _Lexicon:
    """The `frequent` words in descending count order, their `counts`, and the EOS token count."""

    frequent: pa.Array
    counts: np.ndarray
    n_ends: int
    n_symbols: int

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the words, their frequency ranks (-1 if not frequent) and word counts per text."""
        words = Words.spaced(texts)
        strings = words.strings()
        return (
            strings,
            pc.index_in(strings, self.frequent).fill_null(-1).to_numpy(),
            words.counts,
        )

    def examples(
        self, ranks: np.ndarray, n_words: np.ndarray, n_context: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and target symbol of each token. Texts are left-padded with EOS."""
        has_embedding = (ranks >= 0) & (ranks < self.n_symbols - _FIRST_WORD)
        starts = run_offsets(n_words + n_context) + n_context
        symbols = np.full(starts[-1], _END, np.int32)
        symbols[concat_ranges(starts[:-1], n_words)] = np.where(
            has_embedding, ranks + _FIRST_WORD, _RARE
        )
        positions = concat_ranges(starts[:-1], n_words + 1)
        contexts = [symbols[positions - lag] for lag in range(1, n_context + 1)]
        return np.column_stack(contexts), symbols[positions]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with its `vocabulary` (`word`, `count`), token totals and network."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: _Lexicon
    network: LogBilinear


def train_language_model(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a language model on `text`, splitting on whitespace and lowercasing ASCII letters.

    Null texts are treated as empty and yield a single EOS token. Duplicate rows are counted. Token
    counts are exact, but the network parameters also depend on how the input is partitioned.
    """
    texts = documents.select("text")
    count = col("count")
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum(count).alias("count"))
    )
    n_words, n_distinct = vocabulary.agg(
        coalesce(F.sum(count), lit(0)), F.count("*")
    ).first()
    n_eos = texts.count()

    # Prefilter to bound the sort: at most N words can each account for 1/N of the corpus.
    max_candidates = 32 * max(settings.n_frequent, settings.n_symbols)
    candidates = vocabulary.filter(count >= n_words // max_candidates)
    top_words = (
        candidates.orderBy(count.desc(), "word").limit(settings.n_frequent).toArrow()
    )
    words = top_words["word"].combine_chunks()
    counts = top_words["count"].to_numpy()
    lexicon = _Lexicon(words, counts, n_eos, settings.n_symbols)

    smoothed_counts = counts[: settings.n_symbols - _FIRST_WORD] + 1
    rare_count = n_words + n_distinct + 1 - smoothed_counts.sum()
    unigram = np.concatenate([[rare_count, n_eos + 1], smoothed_counts])
    network = LogBilinear(unigram, settings.n_context, settings.n_dimensions)
    for round_idx in range(settings.n_rounds):
        shard = texts.filter(pmod(xxhash64("text"), settings.n_rounds) == round_idx)
        network.parameters += _mean_parameter_update(
            shard, lexicon, network, settings.rate / sqrt(round_idx + 1)
        )
    return LanguageModel(
        vocabulary, n_words + n_eos, n_distinct + (n_eos > 0), lexicon, network
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log probability of each input row's full `text`, treating null as empty.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10 unigram
    probability with add-one smoothing) and `score` (log10 probability under the model).
    """
    model_bc = share(documents.sparkSession, (model.lexicon, model.network))
    partial_scores = apply_chunked_udf(
        lambda chunk: _score_frequent_words(chunk["text"], *model_bc.value),
        "n_tokens long, n_known long, log_counts double, lift double, rare array<string>",
        _LOOKUP_BYTES,
        text=col("text"),
    )
    scores_df = documents.select("doc_id", partial_scores.alias("partial")).select(
        "doc_id", "partial.*"
    )
    scores_df = materialize(scores_df.withColumn("row", monotonically_increasing_id()))

    rare_df = lookup(
        scores_df.select("row", explode("rare").alias("word")), model.vocabulary, "word"
    )
    rare_totals_df = rare_df.groupBy("row").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(col("count") + 1)).alias("more_log_counts"),
    )
    log_normaliser = col("n_tokens") * log10(model.n_tokens + model.n_distinct + 1)
    base_score = (
        col("log_counts") + coalesce("more_log_counts", lit(0)) - log_normaliser
    )
    return scores_df.join(rare_totals_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("more_known", lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("lift")).alias("score"),
    )


def _count_words(batches: Batches) -> Batches:
    for large_chunk in iter_chunks(batches, _COUNTING_BYTES):
        words = [
            Words.spaced(chunk["text"]).strings()
            for chunk in iter_chunks([large_chunk])
        ]
        yield pa.record_batch(
            pc.value_counts(pa.chunked_array(words)).flatten(), ["word", "count"]
        )


def _mean_parameter_update(
    texts: DataFrame, lexicon: _Lexicon, network: LogBilinear, learning_rate: float
) -> np.ndarray:
    """Train on each partition and return the mean parameter update, weighted by token count."""
    model_bc = share(texts.sparkSession, (lexicon, network))

    def train_partition(batches: Batches) -> np.ndarray:
        local_lexicon, initial_network = model_bc.value
        local_network = deepcopy(initial_network)
        n_tokens = 0
        trainer = Trainer(
            local_network, learning_rate, seed=TaskContext.get().partitionId()
        )
        for chunk in iter_chunks(batches, _LOOKUP_BYTES):
            _, ranks, n_words = local_lexicon.look_up(chunk["text"])
            trainer.learn(
                *local_lexicon.examples(ranks, n_words, local_network.n_context)
            )
            n_tokens += len(ranks) + len(n_words)
        return (
            np.append(local_network.parameters - initial_network.parameters, 1.0)
            * n_tokens
        )

    weighted_sums = total(texts, train_partition, (len(network.parameters) + 1,))
    model_bc.destroy()
    return weighted_sums[:-1] / max(weighted_sums[-1], 1)


def _score_frequent_words(
    texts: pa.Array, lexicon: _Lexicon, network: LogBilinear
) -> pa.StructArray:
    """Return each text's partial scores and the words that still need a vocabulary join."""
    words, ranks, n_words = lexicon.look_up(texts)
    is_frequent = ranks >= 0
    n_frequent = run_sums(is_frequent, n_words, np.int64)
    # Append a sentinel so that rank -1 maps to a count of 0.
    log_counts = np.log10(np.append(lexicon.counts, 0) + 1)[ranks]
    lift = network.log_lift(*lexicon.examples(ranks, n_words, network.n_context))
    return struct_array(
        n_tokens=n_words + 1,
        n_known=n_frequent + (lexicon.n_ends > 0),
        log_counts=run_sums(log_counts, n_words) + log10(lexicon.n_ends + 1),
        lift=run_sums(lift, n_words + 1) / log(10),
        rare=pa.ListArray.from_arrays(
            run_offsets(n_words - n_frequent), words.filter(~is_frequent)
        ),
    )
