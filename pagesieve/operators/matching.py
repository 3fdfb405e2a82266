"""Near-duplicate matching strategies and document fingerprinting."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pagesieve.functions import signatures
from pagesieve.functions.token_sets import SET_ID, TOKENS, Summary, summarise_token_sets

# Common defaults for web text: Jaccard distance threshold, hashed features and MinHash tables.
DEFAULT_THRESHOLD = 0.1
DEFAULT_FEATURES = 262_144
DEFAULT_TABLES = 5

# Incremental corpora persist fingerprints indefinitely. Bump this whenever their computation changes.
FINGERPRINT_VERSION = 1
FINGERPRINT_SCHEMA = (
    "set_id binary, tokens array<bigint>, sketch array<bigint>, "
    "signatures array<struct<bucket: bigint, spare: int>>"
)

_MAX_PARTITIONING_THRESHOLD = 1 / 3
_MAX_BAND_WIDTH = 16


@dataclass(frozen=True)
class JaccardMatching:
    """Documents match if the Jaccard distance of their token sets is below ``threshold``.

    The search is exact: there are no false negatives.
    """

    threshold: float = DEFAULT_THRESHOLD

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )

    def signatures(self) -> Summary:
        if self.threshold > _MAX_PARTITIONING_THRESHOLD:
            return signatures.token_signatures(self.threshold)
        return signatures.part_signatures(self.threshold)


@dataclass(frozen=True)
class MinHashMatching(JaccardMatching):
    """MinHash LSH matching with a fixed number of signatures regardless of document length.

    The false negative rate at the threshold is ``threshold ** tables``, as with that many tables
    of one MinHash each. Single-hash tables would put most of a language's documents into the
    buckets of its most frequent words, so more and wider bands are used for the same recall.
    Candidate pairs are verified against their tokens, so there are no false positives.
    """

    features: int = DEFAULT_FEATURES
    tables: int = DEFAULT_TABLES

    def __post_init__(self):
        super().__post_init__()
        if self.threshold == 1 or self.features < 1 or self.tables < 1:
            raise ValueError(
                "min-hashing needs a threshold below 1, features and tables"
            )

    @property
    def band_width(self) -> int:
        """The most MinHashes per band that keep the collision probability at the threshold >= 0.5."""
        return min(
            max(int(math.log(0.5) / math.log1p(-self.threshold)), 1), _MAX_BAND_WIDTH
        )

    @property
    def bands(self) -> int:
        band_miss_probability = 1 - (1 - self.threshold) ** self.band_width
        return math.ceil(
            self.tables * math.log(self.threshold) / math.log(band_miss_probability)
        )

    def signatures(self) -> Summary:
        return signatures.band_signatures(self.bands, self.band_width, self.features)


def compute_fingerprints(
    documents: DataFrame,
    matching: JaccardMatching,
    keep: Sequence[str],
    text_column: str = "raw_text",
    within: Sequence[str] = ("language",),
) -> DataFrame:
    """Fingerprint each document, returning the ``keep`` and ``FINGERPRINT_SCHEMA`` columns.

    Only documents with equal ``within`` columns can match. Among those, ``set_id`` is equal if and
    only if the token sets are equal. Each fingerprint is computed independently with no shuffle,
    so fingerprints can be persisted and compared with later batches.
    """
    summary = summarise_token_sets(
        text_column,
        within,
        set_id=SET_ID,
        tokens=TOKENS,
        sketch=signatures.parity_sketch(),
        signatures=matching.signatures(),
    )
    return documents.select(*keep, summary.alias("_fingerprint")).select(
        *keep, "_fingerprint.*"
    )
