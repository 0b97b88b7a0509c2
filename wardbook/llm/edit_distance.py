"""Spark expressions for bounded edit distance and a cheap lower bound on it."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    exists,
    get,
    getbit,
    least,
    length,
    lit,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

# The band of 2 * max_edits + 1 diagonals and its carry bit must fit in a bigint.
MAX_EDIT_DISTANCE = 30


def characters(text: Column) -> Column:
    """Split a text into an array of strings, one per code point."""
    return F.slice(split(text, ""), 1, length(text))


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance of two ``characters`` arrays, capped at ``max_edits + 1``.

    Uses Myers' bit-parallel algorithm on the diagonals within ``max_edits`` of the main diagonal
    (Hyyrö, 2003). Each step advances a whole column of the band. The ``up`` and ``down`` bit
    vectors mark cells with a vertical delta of +1 and -1, and the distance is tracked along the
    diagonal that ends in the last cell.
    """
    if not 0 <= max_edits <= MAX_EDIT_DISTANCE:
        raise ValueError(f"the limit must be between 0 and {MAX_EDIT_DISTANCE} edits")
    band_mask = (1 << 2 * max_edits + 1) - 1
    padding_mask = (1 << max_edits) - 1
    length_diff = size(left) - size(right)

    def to_bigint(value: int) -> Column:
        return lit(value).cast("bigint")

    def bitwise_nor(a: Column, b: Column) -> Column:
        return a.bitwiseOR(b).bitwiseXOR(to_bigint(band_mask))

    def make_state(vert_pos: Column, vert_neg: Column, distance: Column) -> Column:
        return struct(
            vert_pos.alias("up"), vert_neg.alias("down"), distance.alias("distance")
        )

    def build_match_mask(char: Column, col_index: Column) -> Column:
        match_bits = (
            when(
                get(left, col_index + row - max_edits) == char, to_bigint(1 << row)
            ).otherwise(to_bigint(0))
            for row in range(2 * max_edits + 1)
        )
        return reduce(lambda a, b: a.bitwiseOR(b), match_bits)

    def advance(state: Column, match_mask: Column) -> Column:
        vert_pos, vert_neg = state["up"], state["down"]
        carry_bits = (
            (match_mask.bitwiseAND(vert_pos) + vert_pos)
            .bitwiseXOR(vert_pos)
            .bitwiseAND(to_bigint(band_mask))
        )
        diag_zero = carry_bits.bitwiseOR(match_mask).bitwiseOR(vert_neg)
        horiz_pos = vert_neg.bitwiseOR(bitwise_nor(diag_zero, vert_pos))
        horiz_neg = diag_zero.bitwiseAND(vert_pos)
        diag_zero_shifted = shiftright(diag_zero, 1)
        next_state = make_state(
            horiz_neg.bitwiseOR(bitwise_nor(diag_zero_shifted, horiz_pos)),
            diag_zero_shifted.bitwiseAND(horiz_pos),
            state["distance"] + 1 - getbit(diag_zero, max_edits + length_diff),
        )
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        to_bigint(band_mask ^ padding_mask), to_bigint(padding_mask), F.abs(length_diff)
    )
    final_state = aggregate(transform(right, build_match_mask), initial_state, advance)
    return least(final_state["distance"], lit(max_edits + 1))


def is_within_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the ``banded_distance`` between two texts is at most ``max_edits``."""
    # Bind the arrays to a lambda argument so each text is split once, not once per character.
    char_arrays = array(
        struct(characters(left).alias("one"), characters(right).alias("other"))
    )
    return exists(
        char_arrays,
        lambda pair: banded_distance(pair["one"], pair["other"], max_edits)
        <= max_edits,
    )


def bigram_parity(chars: Column) -> Column:
    """Compute a 64-bit sketch of a ``characters`` array, in which each bigram flips one bit."""

    def get_bigram_mask(char: Column, index: Column) -> Column:
        bigram_hash = F.hash(char, get(chars, index + 1))
        return call_function("shiftleft", lit(1).cast("bigint"), bigram_hash)

    zero = lit(0).cast("bigint")
    return aggregate(
        transform(chars, get_bigram_mask), zero, lambda acc, mask: acc.bitwiseXOR(mask)
    )


def may_be_within_distance(
    left_parity: Column, right_parity: Column, max_edits: int
) -> Column:
    """Return false only if the distance exceeds ``max_edits``. An edit flips at most four bits."""
    return bit_count(left_parity.bitwiseXOR(right_parity)) <= 4 * max_edits
