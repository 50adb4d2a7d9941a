"""Compact MinHash fingerprints for estimating text similarity, using only Spark built-in functions.

One-permutation MinHash hashes every word shingle once. The top bits of a hash select a bin, and
each bin keeps its minimum hash. An empty bin is filled from the first non-empty bin in its own
probe sequence (Shrivastava, "Optimal Densification", ICML 2017). Only the lowest bits of each
bin are stored, and the estimate is corrected for random collisions (Li and König, "b-Bit
Minwise Hashing", WWW 2010). A fingerprint is a single expression, with no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Number of individual probes to try before falling back to a hash-based ordering of all bins.
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """MinHash fingerprint configuration. Fingerprints are comparable only if their parameters and seed match."""

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bins < 64
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.shingle_words < 1
        ):
            raise ValueError(
                "bins must be a power of two from 64, bits one up to 16, and shingle_words positive"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a whole text, packed into ``bins * bits / 64`` longs.

        Differences in case and in the type or amount of ASCII whitespace are ignored. A text shorter
        than a shingle is treated as one shingle; null, empty and blank texts have the same fingerprint.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
        minima = self._bin_minima(_let(words, self._shingle_hashes))
        return _let(_let(minima, self._densified), self._packed)

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(left: Column, right: Column) -> Column:
            shifted = [
                shiftrightunsigned(left.bitwiseXOR(right), shift)
                for shift in range(self.bits)
            ]
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatches = aggregate(
            zip_with(first, second, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return _let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                lit(self.seed),
                *[get(words, start + i) for i in range(self.shingle_words)],
            )

        return transform(
            sequence(lit(0), greatest(size(words) - self.shingle_words, lit(0))),
            hash_shingle,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash with its lowest bit dropped, or null for an empty bin.

        The lowest bit is cleared in all hashes and set in a sentinel at each bin's upper bound. After
        sorting them together, each bin starts with its minimum or, if empty, with its sentinel.
        """
        shift = 65 - self.bins.bit_length()
        bin_ids = sequence(lit(-self.bins // 2).cast("bigint"), lit(self.bins // 2 - 1))
        sentinels = transform(
            bin_ids, lambda bin_id: shiftleft(bin_id, shift).bitwiseOR((1 << shift) - 1)
        )

        def get_first_per_bin(values: Column) -> Column:
            return F.filter(
                values,
                lambda value, i: (i == 0)
                | (shiftright(value.bitwiseXOR(get(values, i - 1)), shift) != 0),
            )

        ordered = sort_array(
            concat(transform(hashes, lambda value: value.bitwiseAND(-2)), sentinels)
        )
        return transform(
            _let(ordered, get_first_per_bin),
            lambda x: when(x % 2 == 0, shiftright(x, 1)),
        )

    def _densified(self, minima: Column) -> Column:
        def fill_bin(bin_id: Column, filled_ids: Column) -> Column:
            probes = [
                pmod(F.hash(bin_id, lit(attempt)), lit(self.bins))
                for attempt in range(_DIRECT_PROBES)
            ]
            ranked = transform(
                filled_ids,
                lambda donor: struct(xxhash64(bin_id, donor), donor.alias("donor")),
            )
            value = coalesce(
                *[get(minima, donor) for donor in [*probes, array_min(ranked)["donor"]]]
            )
            # Rehash per bin; otherwise one low-bit collision between two short texts would repeat across many bins.
            return xxhash64(value, bin_id)

        return _let(
            array_compact(
                transform(minima, lambda x, bin_id: when(x.isNotNull(), bin_id))
            ),
            lambda filled_ids: transform(
                minima, lambda x, bin_id: coalesce(x, fill_bin(bin_id, filled_ids))
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(acc: Column, value: Column) -> Column:
            return shiftleft(acc, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        return transform(
            sequence(lit(1), lit(self.bins), lit(bins_per_long)),
            lambda start: aggregate(
                F.slice(values, start, bins_per_long),
                lit(0).cast("bigint"),
                append_bits,
            ),
        )


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    return lower(
        array_join(transform(fingerprint, lambda part: lpad(F.hex(part), 16, "0")), "")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
