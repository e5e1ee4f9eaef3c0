"""Near-duplicate detection using MinHash LSH, with odd sketches to filter the candidates.

1. Compute each text's shingle count, fingerprint, band keys and odd sketch in a single pass.
2. Deduplicate texts with identical shingle sets.
3. Treat texts that share a band key as candidates. The Hamming distance between two odd sketches
   estimates their similarity (Mitzenmacher, Pagh and Pham, 2014), which prunes most candidates
   without shuffling any text.
4. Cluster the remaining candidates and verify links within each cluster on the full shingle sets.
5. Group duplicates by the connected components of the verified links.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm import arrays
from spokeline.llm.components import find_connected_components
from spokeline.llm.group_links import find_links_within_groups
from spokeline.llm.tasks import (
    ArrowColumns,
    KernelOutput,
    Materializer,
    column,
    map_slices,
    scratch_tables,
    temp_column_name,
    text_column,
)
from spokeline.scratch import (
    broadcast_if_small,
    checkpoint_with_size,
    materialize_to_parquet,
)

_ASCII_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_SIGNATURE_DDL = (
    "id LONG, n_shingles LONG, fingerprint BINARY, bands ARRAY<LONG>, sketch BINARY"
)
_SKETCHES_PER_BLOCK = 2048
_TEXT_BYTES_PER_BLOCK = 4 * 1024 * 1024
_TEXTS_PER_BLOCK = 1024
_SHINGLES_IN_CACHE = 65_536
_SHINGLES_PER_MATMUL = 2048


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are linked if their sets of `words`-word shingles have a Jaccard similarity of at least
    `percent`%. With the defaults, the false negative rate for an isolated pair is about 1 in 40,000 at
    exactly 75% and 1 in 8 million at 80%; there are no false positive links. A candidate is pruned
    only if its estimated similarity is more than `safety` standard errors below the threshold.
    """

    words: int = 5
    percent: int = 75
    bands: int = 40
    band_size: int = 5
    sketch_words: int = 16
    safety: float = 5.0

    @property
    def sample_count(self) -> int:
        return self.bands * self.band_size

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, in a ragged array."""
        words = arrays.Words.split(texts, _ASCII_LOWER)
        lengths = np.diff(words.offsets)
        # Zero-pad each text, so that one with too few words still produces a single shingle.
        starts = arrays.lengths_to_offsets(lengths + self.words)
        padded = np.zeros(starts[-1] + self.words, np.uint64)
        padded[arrays.ranges(starts[:-1], lengths)] = arrays.hash_strings(
            words.distinct
        )[words.codes]
        window_hashes = sum(
            padded[i : i + starts[-1]] * multiplier
            for i, multiplier in enumerate(_make_odd_multipliers(self.words))
        )
        counts = np.maximum(lengths - self.words + 1, lengths > 0)
        shingles = arrays.mix64(window_hashes[arrays.ranges(starts[:-1], counts)])
        offsets = arrays.lengths_to_offsets(counts)
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        return shingles[is_new[:-1]], arrays.lengths_to_offsets(is_new)[offsets]

    def samples(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one MinHash sample per set and hash function. Empty sets use a minimum of zero."""
        sizes = np.diff(offsets)
        nonempty_indices = np.flatnonzero(sizes)
        min_hashes = np.zeros((self.sample_count, len(sizes)), np.uint32)
        multipliers = _make_odd_multipliers(self.sample_count).astype(np.uint32)
        for batch in arrays.bounded_slices(sizes[nonempty_indices], _SHINGLES_IN_CACHE):
            set_ids = nonempty_indices[batch]
            values = shingles[offsets[set_ids[0]] : offsets[set_ids[-1] + 1]].astype(
                np.uint32
            )
            starts = offsets[set_ids] - offsets[set_ids[0]]
            permuted = np.empty_like(values)
            for row, multiplier in zip(min_hashes, multipliers, strict=True):
                row[set_ids] = np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
        # Mix in the hash function's index, so equal values from different functions do not collide.
        return arrays.mix64(
            min_hashes.T
            + (np.arange(self.sample_count, dtype=np.uint64) << np.uint64(32))
        )

    def odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        """Build odd sketches. Each sample flips one bit, so shared samples cancel in the XOR of two sketches."""
        sketches = np.zeros((len(samples), self.sketch_words), np.uint64)
        word_indices = (samples >> np.uint64(6)).astype(np.int64) % self.sketch_words
        word_indices += np.arange(len(samples))[:, None] * self.sketch_words
        np.bitwise_xor.at(
            sketches.reshape(-1),
            word_indices.ravel(),
            (np.uint64(1) << (samples & np.uint64(63))).ravel(),
        )
        return sketches

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
        num_bits = 64 * self.sketch_words
        return 1 + num_bits / (4 * self.sample_count) * np.log(
            np.maximum(1 - 2 * hamming_distances / num_bits, 1 / num_bits)
        )

    def sign(self, rows: ArrowColumns) -> KernelOutput:
        shingles, offsets = self.shingle_sets(rows["text"])
        samples = self.samples(shingles, offsets)
        fingerprints = [
            xxhash.xxh3_128_digest(doc_shingles)
            for doc_shingles in np.split(shingles, offsets[1:-1])
        ]
        band_keys = (
            samples.reshape(len(samples), self.bands, self.band_size)
            .sum(axis=2)
            .astype(np.int64)
        )
        bands = arrays.to_list_array(
            band_keys.ravel(), np.arange(len(band_keys) + 1) * self.bands
        )
        yield rows["id"], np.diff(offsets), fingerprints, bands, arrays.pack_rows(
            self.odd_sketches(samples)
        )

    def plausible(
        self, sketches: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs whose estimated similarity is at least the threshold minus the safety margin."""
        threshold = self.percent / 100
        lower_bound = threshold - self.safety * math.sqrt(
            threshold * (1 - threshold) / self.sample_count
        )
        distance_cutoff = np.count_nonzero(
            self.estimate(np.arange(64 * self.sketch_words + 1)) >= lower_bound
        )
        bitmaps = arrays.unpack_rows(sketches, np.uint64)
        right_bitmaps = np.ascontiguousarray(bitmaps[right].T)
        distances = [
            np.bitwise_count(right_bitmaps ^ bitmap[:, None]).sum(
                axis=0, dtype=np.uint32
            )
            for bitmap in bitmaps[left]
        ]
        return np.array(distances) < distance_cutoff

    def similar(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs whose exact Jaccard similarity meets the threshold."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        overlap = _count_shared_shingles(shingles, offsets, left, right)
        return (
            100 * overlap >= self.percent * (sizes[left, None] + sizes[right] - overlap)
        ) & (overlap > 0)


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` (smallest id in its duplicate group) and `kept` for each row.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased, and are never truncated. A text
    shorter than the shingle size forms a single shingle. Null, empty and blank texts are never linked.
    Ids are integers. Rows that share an id count as one document, but each gets an output row. A row
    with a null id is never linked, has a null component and is kept.
    Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        column(id_col).cast("long").alias("id"), text_column(text_col).alias("text")
    )
    with scratch_tables(docs.sparkSession, "minhash") as materialize:
        raw_signatures = map_slices(texts, minhash.sign, _SIGNATURE_DDL, "text")
        signatures = materialize(
            raw_signatures.withColumn("row", F.monotonically_increasing_id())
        )
        distinct_signatures, duplicate_links = _deduplicate_signatures(
            signatures.filter("n_shingles > 0 AND id IS NOT NULL")
        )
        candidates = _buckets(distinct_signatures)
        candidate_links = materialize(
            find_links_within_groups(
                candidates, minhash.plausible, _SKETCHES_PER_BLOCK, materialize
            )
        )
        components = find_connected_components(
            _verify_candidate_links(texts, candidate_links, minhash, materialize).union(
                duplicate_links
            )
        )
        component_id = F.coalesce("component_id", "id")
        result = signatures.join(components.hinted(), "id", "left").select(
            "id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )
        return materialize_to_parquet(result, "near-duplicates").withColumnRenamed(
            "id", id_col
        )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by `near_duplicates` with all their columns, deduplicated by non-null id."""
    key_col = temp_column_name()
    kept_col = temp_column_name()
    dedup_results = near_duplicates(docs, minhash, id_col, text_col).toDF(
        key_col, "n_shingles", "component_id", kept_col
    )
    duplicates = checkpoint_with_size(
        dedup_results.filter(F.col(key_col).isNotNull())
        .groupBy(key_col, kept_col)
        .count()
        .filter(~F.col(kept_col) | (F.col("count") > 1))
    )
    join_condition = column(id_col) == F.col(key_col)
    unique_docs = docs.join(
        duplicates.hinted(duplicates.rows.select(key_col)), join_condition, "left_anti"
    )
    repeated_ids = duplicates.rows.filter(kept_col).select(key_col)
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(
            duplicates.hinted(repeated_ids), join_condition, "left_semi"
        ).dropDuplicates([id_col])
    )


def _deduplicate_signatures(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative signature per distinct shingle set, and links from its duplicates to it."""
    representatives = (
        signatures.groupBy("fingerprint")
        .agg(F.expr("min(struct(id, row)) AS first"), F.expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    joined = signatures.join(broadcast_if_small(representatives), "fingerprint", "left")
    return joined.filter("first IS NULL OR row = first.row"), joined.filter(
        "id != first.id"
    ).select("id", "first.id")


def _buckets(signatures: DataFrame) -> DataFrame:
    """Return the sketches in each LSH bucket with multiple texts, deduplicating buckets with identical members."""
    band_keys = signatures.selectExpr("id", "explode(bands) AS group")
    candidate_buckets = (
        band_keys.groupBy("group")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("bit_xor(xxhash64(id)) AS members"),
            F.expr("min(id) AS first"),
        )
        .filter("size > 1")
        .groupBy("size", "members", "first")
        .agg(F.min("group").alias("group"))
    )
    # When texts share a bucket because of a common passage, the shortest is the most similar to the others.
    sketches = signatures.selectExpr(
        "id", "sketch AS payload", "1 AS weight", "-n_shingles AS centrality"
    )
    return band_keys.join(
        broadcast_if_small(candidate_buckets.select("group")), "group", "left_semi"
    ).join(sketches, "id")


def _verify_candidate_links(
    texts: DataFrame,
    candidate_links: DataFrame,
    minhash: MinHash,
    materialize: Materializer,
) -> DataFrame:
    """Return links verified by exact Jaccard similarity within each cluster of candidate links."""
    # An original shares more band keys with its variants than they do with each other.
    bucket_counts = (
        candidate_links.selectExpr("stack(2, id, root) AS id", "group")
        .groupBy("id")
        .agg(F.count_distinct("group").alias("centrality"))
    )
    clusters = (
        find_connected_components(candidate_links.drop("group"))
        .rows.toDF("id", "group")
        .join(bucket_counts, "id")
    )
    members = (
        texts.join(broadcast_if_small(clusters), "id")
        .distinct()
        .withColumn(
            "weight",
            F.greatest(
                F.octet_length("text"), F.lit(_TEXT_BYTES_PER_BLOCK // _TEXTS_PER_BLOCK)
            ),
        )
        .withColumnRenamed("text", "payload")
    )
    return find_links_within_groups(
        members, minhash.similar, _TEXT_BYTES_PER_BLOCK, materialize
    ).drop("group")


def _count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each left set shares with each right set other than itself, using incidence matrix products."""
    _, first_seen, shingle_ids, doc_freqs = np.unique(
        shingles, return_index=True, return_inverse=True, return_counts=True
    )
    entries = np.flatnonzero(doc_freqs[shingle_ids] > 1)
    # Sort by first occurrence, so that adjacent shingles mostly belong to the same few sets.
    entries = entries[np.argsort(first_seen[shingle_ids[entries]])]
    shingle_offsets = arrays.run_offsets(shingle_ids[entries])
    set_ids = arrays.offsets_to_row_indices(offsets)[entries]
    shingle_ids = arrays.offsets_to_row_indices(shingle_offsets)
    overlap = np.zeros((len(left), len(right)), np.int64)
    split_points = shingle_offsets[_SHINGLES_PER_MATMUL:-1:_SHINGLES_PER_MATMUL]
    for batch_set_ids, columns in zip(
        np.split(set_ids, split_points),
        np.split(shingle_ids % _SHINGLES_PER_MATMUL, split_points),
        strict=True,
    ):
        in_batch = np.bincount(batch_set_ids, minlength=len(offsets) - 1) > 0
        row_indices = np.cumsum(in_batch) - 1
        incidence = np.zeros((in_batch.sum(), columns.max(initial=0) + 1), np.float32)
        incidence[row_indices[batch_set_ids], columns] = 1
        left_mask = in_batch[left]
        right_mask = in_batch[right]
        product = (
            incidence[row_indices[left[left_mask]]]
            @ incidence[row_indices[right[right_mask]]].T
        )
        overlap[np.ix_(left_mask, right_mask)] += product.astype(np.int64)
    return overlap


def _make_odd_multipliers(count: int) -> np.ndarray:
    return arrays.mix64(np.arange(count)) | np.uint64(1)
