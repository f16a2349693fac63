"""A word bigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

    P(w | v) = (c(v, w) - D(c(v, w))) / c(v) + backoff(v) * P(w)

``P(w)`` grows with the continuation count, the number of distinct words that precede ``w``. Each
order has three discounts ``D``, for counts of one, two and more. Words and bigrams are identified
by 64-bit hashes, and the vocabulary grows with the corpus.

Markup is out of vocabulary and gets the probability of an unseen word. Otherwise a model trained on
the corpus itself would score menus and tables as very fluent, since their separators repeat.

The model is stored so that the log-probability of a text is a plain sum. Each word adds
``log P(w) + log backoff(w)``, and each bigram in the model adds its gain over the backoff estimate.
Both can therefore be looked up wherever they are stored, and the partial sums combined afterwards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.counting import (
    ShardedCounter,
    PairCounts,
    pair_hashes,
    summed,
    make_pair_counts,
)
from tillbook.llm.tables import (
    hint_shuffle_hash,
    map_batches,
    text_or_empty,
    unpack_documents,
    with_computed_columns,
)
from tillbook.llm.words import (
    to_list_array,
    hash_strings,
    list_sums,
    lengths_to_offsets,
    split_words,
)
from tillbook.operators.sizes import shuffle_partitions
from tillbook.sources.scratch import materialize

# Lower bound on the assumed vocabulary size, however small the corpus.
MIN_VOCABULARY_SIZE = 2**20
# A word is markup if it consists only of SYMBOLS, or has at least MARKUP_SYMBOLS at its ends.
SYMBOLS = "#*$%&|<>"
MARKUP_SYMBOLS = 3

# Per-word statistics: occurrences of bigrams it starts, its continuation count, and occurrences of
# retained bigrams it ends and starts. _KEPT counts the distinct retained bigrams it starts, by
# frequency. The boundary token also holds _SEEN: how many distinct bigrams occur one to four times.
_KEPT = ("kept_1", "kept_2", "kept_3")
_SEEN = ("seen_1", "seen_2", "seen_3", "seen_4")
_STATISTICS = ("count", "followed", "ends_kept", "starts_kept", *_KEPT, *_SEEN)
# In PairCounts, the IDs after the statistic IDs denote markup, the text boundary, and then words.
_MARKUP, _BOUNDARY, _FIRST_WORD = range(len(_STATISTICS), len(_STATISTICS) + 3)
# Codebook size, and bytes of text sampled to build it. Words outside it are shuffled as hashes.
_CODES, _CODE_BOOK_BYTES = 2**19, 2**25
# Each counting task receives the bigrams of this many bytes of text.
_TEXT_BYTES_PER_SHARD = 2**24
_PAIRS_PER_SHARD = 2**21
# Weights are integer multiples of this many nats, so that their sum is order-independent.
_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class BigramModel:
    """Word and bigram weights, stored in arrays sorted by hash for binary search.

    ``common`` is broadcast: a tuple of hashes and weights for a bounded number of the most frequent
    words, followed by those of the most frequent bigrams. ``rare`` holds the arrays of all other
    words and bigrams, one row per shard, or is None if there are none. ``has_rare`` flags whether
    it contains words and bigrams, respectively. Word weights are relative to the ``unseen`` weight.
    """

    common: Broadcast
    rare: DataFrame | None
    shards: int
    has_rare: tuple[bool, bool]
    unseen: int


def train(
    docs: DataFrame,
    min_count: int = 5,
    broadcast_pairs: int = 4_000_000,
    broadcast_words: int = 4_000_000,
) -> BigramModel:
    """Train the model on all bigrams in the corpus, excluding those that contain markup.

    Bigrams seen fewer than ``min_count`` times count towards all totals and discounts, but their
    probability mass goes to the backoff, so a text cannot improve its own score.
    ``broadcast_pairs`` and ``broadcast_words`` cap the broadcast entries, at 12 bytes each, and do
    not affect scores. A corpus without words yields the uniform model.
    """
    spark = docs.sparkSession
    counts = materialize(_count_ngrams(docs, min_count), "pair-counts")
    words, pair_discounts, unseen_weight = _estimate_unigrams(
        counts.filter(F.isnull("context"))
    )
    contexts = words.filter(F.col("starts_kept") > 0).select(
        F.col("word").alias("context"), "spare"
    )
    unigrams = words.filter(F.col("ends_kept") > 0).select("word", "unigram")
    pairs = counts.filter(F.isnotnull("context")).select("context", "word", "count")

    def hash_pairs(batch: pa.StructArray) -> list[np.ndarray]:
        context, word = (field.to_numpy().view(np.uint64) for field in batch.flatten())
        return [pair_hashes(context, word).view(np.int64)]

    gain = _discounted_count("count", pair_discounts) / (
        F.col("spare") * F.col("unigram")
    )
    pair_stats = pairs.join(hint_shuffle_hash(contexts), "context").join(
        hint_shuffle_hash(unigrams), "word"
    )
    pair_stats = with_computed_columns(
        pair_stats, F.struct("context", "word"), hash_pairs, "key long"
    )
    pair_weights = pair_stats.select(
        "key", "count", _quantize_weight(F.log1p(gain)).alias("weight")
    )
    word_weights = words.select(F.col("word").alias("key"), "count", "weight")

    word_threshold, n_rare_words = _find_count_threshold(words, broadcast_words)
    pair_threshold, n_rare_pairs = _find_count_threshold(pairs, broadcast_pairs)
    arrays = _sorted_arrays(word_weights, word_threshold), *_sorted_arrays(
        pair_weights, pair_threshold
    )
    rare_weights = word_weights.filter(F.col("count") < word_threshold)
    if n_rare_pairs:
        rare_weights = rare_weights.union(
            pair_weights.filter(F.col("count") < pair_threshold)
        )
    shards = max(
        shuffle_partitions(spark), -(-(n_rare_words + n_rare_pairs) // _PAIRS_PER_SHARD)
    )
    has_rare = n_rare_words > 0, n_rare_pairs > 0
    rare = _store_shards(rare_weights, shards) if any(has_rare) else None
    return BigramModel(
        spark.sparkContext.broadcast(arrays), rare, shards, has_rare, unseen_weight
    )


def estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the number of n-grams with each count.

    Falls back to half of each count if the corpus is too small for a usable estimate.
    """
    count = np.arange(1, 4)
    if count_of_counts[1:5].all():
        ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimate = (
            count - (count + 1) * ratio * count_of_counts[2:5] / count_of_counts[1:4]
        )
        if (estimate > 0).all():
            return np.append(0.0, estimate)
    return np.append(0.0, count / 2)


def perplexities(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Replace ``text`` with its per-token ``perplexity``, or null if it has no words.

    The end of the text counts as a token. Frequent words and bigrams are looked up in the broadcast.
    Only the hashes of the rest are shuffled to the model shards, so no hot key can overload a shard.
    """
    common = model.common
    has_shards = model.rare is not None
    has_rare = model.has_rare
    unseen_weight = model.unseen

    def score_batch(texts: pa.Array) -> list:
        common_words, *common_pairs = common.value
        vocabulary, token_ids, offsets = _encode_word_sequence(texts)
        word_found, word_gains = _lookup_weights(
            *common_words, vocabulary.view(np.int64)
        )
        contexts = vocabulary[token_ids[:-1]]
        words = vocabulary[token_ids[1:]]
        pairs = pair_hashes(contexts, words)
        pair_found, pair_gains = _lookup_weights(*common_pairs, pairs.view(np.int64))
        total = list_sums(word_gains[token_ids[1:]], offsets) + list_sums(
            pair_gains, offsets
        )

        word_misses = ~word_found[token_ids[1:]] & (words != _MARKUP) & has_rare[0]
        pair_misses = (
            ~pair_found & (words != _MARKUP) & (contexts != _MARKUP) & has_rare[1]
        )
        keys = np.column_stack([words, pairs])[
            np.column_stack([word_misses, pair_misses])
        ]
        key_offsets = (
            lengths_to_offsets(word_misses)[offsets]
            + lengths_to_offsets(pair_misses)[offsets]
        )
        n_tokens = np.diff(offsets)
        return [
            n_tokens,
            total + unseen_weight * n_tokens,
            to_list_array(keys.view(np.int64), key_offsets),
        ]

    doc_struct = F.struct("*").withField("perplexity", F.lit(0.0)).dropFields("text")
    rows = docs.select(doc_struct.alias("doc"), "text")
    rows = with_computed_columns(
        rows, text_or_empty(), score_batch, "steps long, total long, open array<long>"
    )
    if has_shards:
        row_id = F.monotonically_increasing_id()
        rows = materialize(rows.drop("text").withColumn("asker", row_id), "open-pairs")
        rows = rows.join(
            hint_shuffle_hash(_lookup_in_shards(rows, model)), "asker", "left"
        )
        rows = rows.withColumn("total", F.col("total") + F.coalesce("gain", F.lit(0)))
    return unpack_documents(
        rows, perplexity=F.exp(-_WEIGHT_UNIT * F.try_divide("total", "steps"))
    )


def _encode_word_sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, the texts as indices into them, and the bigram offsets.

    A boundary token precedes and follows each text that has words.
    """
    words, offsets = split_words(texts)
    lengths = np.diff(offsets)
    encoded = words.dictionary_encode()
    vocabulary = np.append(_word_hashes(encoded.dictionary), np.uint64(_BOUNDARY))
    boundary_id = len(vocabulary) - 1
    token_ids = np.append(
        boundary_id,
        np.insert(encoded.indices.to_numpy(), offsets[1:][lengths > 0], boundary_id),
    )
    return vocabulary, token_ids, lengths_to_offsets(lengths + (lengths > 0))


def _word_hashes(words: pa.Array) -> np.ndarray:
    full_len = pc.binary_length(words).to_numpy()
    trimmed_len = pc.binary_length(pc.ascii_trim(words, SYMBOLS)).to_numpy()
    return np.where(
        (trimmed_len == 0) | (full_len - trimmed_len >= MARKUP_SYMBOLS),
        _MARKUP,
        hash_strings(words),
    )


def _build_codebook(texts: DataFrame, text_bytes: int) -> np.ndarray:
    """Return the word hash for each code. Codes reduce shuffle size without affecting counts."""
    counter = ShardedCounter(shuffle_partitions(texts.sparkSession))
    codes_per_shard = _CODES // counter.shards

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[PairCounts]:
        for batch in batches:
            vocabulary, token_ids, _ = _encode_word_sequence(batch["text"])
            yield make_pair_counts(vocabulary, 0, np.bincount(token_ids))[
                :, vocabulary >= _FIRST_WORD
            ]

    def select_top_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, _, counts = counter.gather(batches).view(np.int64)
        top_indices = np.argsort(-counts)[:codes_per_shard]
        yield pa.record_batch(
            {"word": words[top_indices], "count": counts[top_indices]}
        )

    sample = texts.sample(_CODE_BOOK_BYTES / max(text_bytes, _CODE_BOOK_BYTES), seed=0)
    top_words = map_batches(
        counter.scatter(sample, count_words), select_top_words, "word long, count long"
    )
    words = top_words.toArrow().sort_by([("count", "descending")])["word"].to_numpy()
    return np.append(np.arange(_FIRST_WORD), words).view(np.uint64)


def _count_ngrams(docs: DataFrame, min_count: int) -> DataFrame:
    """Return the statistics per ``word``, and the ``context``, ``word`` and ``count`` per bigram.

    The first shuffle aggregates the bigram counts, and the second the per-word statistics.
    """
    texts = docs.select(text_or_empty().alias("text"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(
        text_bytes // _TEXT_BYTES_PER_SHARD, shuffle_partitions(docs.sparkSession)
    )
    pair_counter = ShardedCounter(shards)
    word_counter = ShardedCounter(shards, len(_STATISTICS))
    codebook = docs.sparkSession.sparkContext.broadcast(
        _build_codebook(texts, text_bytes)
    )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[PairCounts]:
        hashes = np.sort(codebook.value)
        codes = np.argsort(codebook.value).view(np.uint64)
        for batch in batches:
            vocabulary, token_ids, _ = _encode_word_sequence(batch["text"])
            words = np.where(*_lookup_weights(hashes, codes, vocabulary), vocabulary)[
                token_ids
            ]
            is_word_pair = (words[:-1] != _MARKUP) & (words[1:] != _MARKUP)
            yield summed(
                make_pair_counts(words[:-1][is_word_pair], words[1:][is_word_pair], 1)
            )

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[PairCounts]:
        contexts, words, counts = pairs = pair_counter.gather(batches)
        stat_id = _STATISTICS.index
        yield summed(make_pair_counts(contexts, stat_id("count"), counts))
        yield summed(make_pair_counts(words, stat_id("followed"), 1))
        frequencies, count_of_counts = np.unique(
            counts[counts <= len(_SEEN)], return_counts=True
        )
        yield make_pair_counts(
            _BOUNDARY, stat_id(_SEEN[0]) + frequencies - 1, count_of_counts
        )
        contexts, words, counts = pairs = pairs[:, counts >= min_count]
        yield pairs
        yield make_pair_counts(words, stat_id("ends_kept"), counts)
        yield make_pair_counts(contexts, stat_id("starts_kept"), counts)
        yield make_pair_counts(
            contexts, stat_id(_KEPT[0]) + np.minimum(counts, len(_KEPT)) - 1, 1
        )

    def decode(words: np.ndarray) -> np.ndarray:
        max_code = len(codebook.value) - 1
        return np.where(
            words <= max_code, codebook.value[np.minimum(words, max_code)], words
        ).view(np.int64)

    def build_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, counts = word_counter.gather(batches)
        is_pair = second >= len(_STATISTICS)
        words, word_indices = np.unique(first[~is_pair], return_inverse=True)
        stats = np.zeros((len(_STATISTICS), len(words)), np.int64)
        stats[second[~is_pair], word_indices] = counts[~is_pair]
        yield pa.record_batch(
            [pa.nulls(len(words), pa.int64()), decode(words), *stats], columns
        )
        pairs = (
            decode(first[is_pair]),
            decode(second[is_pair]),
            counts[is_pair].view(np.int64),
        )
        null_columns = [pa.nulls(is_pair.sum(), pa.int64())] * (
            len(columns) - len(pairs)
        )
        yield pa.record_batch([*pairs, *null_columns], columns)

    columns = ["context", "word", *_STATISTICS]
    partial_stats = word_counter.scatter(
        pair_counter.scatter(texts, count_pairs), compute_stats
    )
    return map_batches(
        partial_stats, build_rows, ", ".join(f"{name} long" for name in columns)
    )


def _estimate_unigrams(words: DataFrame) -> tuple[DataFrame, np.ndarray, int]:
    """Add each word's ``weight``, ``unigram`` probability and backoff count mass (``spare``).

    Also returns the bigram discounts and the weight of an unseen word.
    """
    n_words, n_pairs, *count_of_counts = words.agg(
        F.count_if(F.col("followed") > 0),
        *[F.coalesce(F.sum(name), F.lit(0)) for name in ("followed", *_SEEN)],
        *[F.count_if(F.col("followed") == n) for n in range(5)],
    ).first()
    pair_hist = np.array([0, *count_of_counts[:4]])
    word_hist = np.array(count_of_counts[4:])
    pair_discounts = estimate_discounts(pair_hist)
    word_discounts = estimate_discounts(word_hist)
    total_discount = float(
        word_discounts @ [*word_hist[:3], n_words - word_hist[1:3].sum()]
    )
    vocabulary_size = max(n_words + int(word_hist[0]) + 1, MIN_VOCABULARY_SIZE)
    unseen_prob = (total_discount / n_pairs if n_pairs else 1) / vocabulary_size
    unseen_weight = round(np.log(unseen_prob) / _WEIGHT_UNIT)

    unigram = (
        _discounted_count("followed", word_discounts) / max(n_pairs, 1) + unseen_prob
    )
    discount_mass = sum(
        F.col(name) * discount
        for name, discount in zip(_KEPT, pair_discounts[1:].tolist())
    )
    backoff_mass = F.col("count") - F.col("starts_kept") + discount_mass
    backoff = F.coalesce(F.try_divide(backoff_mass, F.col("count")), F.lit(1.0))
    weight = _quantize_weight(F.log(unigram * backoff)) - unseen_weight
    words = words.withColumns(
        {"weight": weight, "unigram": unigram, "spare": backoff_mass}
    )
    return words, pair_discounts, unseen_weight


def _discounted_count(count: str, discounts: np.ndarray) -> Column:
    return F.col(count) - F.lit(discounts.tolist())[F.least(count, F.lit(3))]


def _quantize_weight(nats: Column) -> Column:
    return F.rint(nats / _WEIGHT_UNIT).cast("int")


def _sorted_arrays(
    weights_df: DataFrame, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    common = weights_df.filter(F.col("count") >= threshold).select("key", "weight")
    table = common.toArrow().sort_by("key")
    return table["key"].to_numpy(), table["weight"].to_numpy()


def _find_count_threshold(rows: DataFrame, max_rows: int) -> tuple[int, int]:
    """Return a count threshold met by at most ``max_rows`` rows, and the number of rows below it."""
    bit_length = F.length(F.bin("count"))
    histogram = sorted(rows.groupBy(bit_length).agg(F.count("*")).collect())
    threshold = 0
    n_below = 0
    n_above = sum(size for _, size in histogram)
    for bits, size in histogram:
        if n_above <= max_rows:
            break
        threshold = 2**bits
        n_below = n_below + size
        n_above = n_above - size
    return threshold, n_below


def _shard_id(shards: int) -> Column:
    return F.pmod(F.hash("key"), F.lit(shards)).alias("shard")


def _store_shards(weights_df: DataFrame, shards: int) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("key", "weight"))).alias("entries")
    arrays = F.col("entries.key").alias("keys"), F.col("entries.weight").alias(
        "weights"
    )
    sharded = (
        weights_df.groupBy(_shard_id(shards)).agg(entries).select("shard", *arrays)
    )
    return materialize(sharded, "rare-pairs")


def _lookup_in_shards(rows: DataFrame, model: BigramModel) -> DataFrame:
    """Look up the unresolved keys (``open``) and sum their ``gain`` per row ID (``asker``).

    Each partition is sorted so that a task receives its shard's arrays before the lookup keys.
    """

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, np.int64)
        weights = np.zeros(0, np.int32)
        for batch in batches:
            if batch["keys"][0].is_valid:
                keys, weights = (
                    batch[name][0].values.to_numpy() for name in ("keys", "weights")
                )
                batch = batch.slice(1)
            found, gains = _lookup_weights(keys, weights, batch["key"].to_numpy())
            yield pa.record_batch({"asker": batch["asker"], "gain": gains}).filter(
                found
            )

    lookup_keys = rows.select("asker", F.explode("open").alias("key"))
    return (
        lookup_keys.select("*", _shard_id(model.shards))
        .unionByName(model.rare, allowMissingColumns=True)
        .repartitionById(model.shards, "shard")
        .sortWithinPartitions(F.isnull("keys"))
        .mapInArrow(lookup_partition, "asker long, gain int")
        .groupBy("asker")
        .agg(F.sum("gain").alias("gain"))
    )


def _lookup_weights(
    keys: np.ndarray, weights: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of ``lookup_keys`` found in sorted ``keys``, and their weights (0 if absent)."""
    if not len(keys):
        return np.zeros(len(lookup_keys), bool), np.zeros(len(lookup_keys), np.int32)
    # Search in ascending order for CPU cache locality.
    order = np.argsort(lookup_keys)
    positions = np.empty_like(order)
    positions[order] = np.searchsorted(keys, lookup_keys[order]).clip(max=len(keys) - 1)
    found = keys[positions] == lookup_keys
    return found, weights[positions] * found
