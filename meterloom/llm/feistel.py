"""Column expressions for keyed, format-preserving digit permutation and regex-based text replacement."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_FEISTEL_ROUNDS = 10
_MAX_CYCLE_WALK_STEPS = 128


def permute(digits: Column, radices: Column, key: Column) -> Column:
    """Map a mixed-radix digit array to another with the same radices. The mapping is a bijection for a given key.

    Uses an alternating Feistel network (Black and Rogaway, 2002) whose halves are the even and odd positions.
    Each round shifts every digit in one half by a SHA-256 hash of the key and the entire other half.
    """

    def apply_round(state: Column, moduli: Column, round_num: Column) -> Column:
        other_half = F.filter(state, lambda _, index: index % 2 != round_num % 2).cast(
            "array<string>"
        )

        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            shift = F.conv(
                F.substring(F.sha2(F.concat_ws(":", index, seed), 256), 1, 15), 16, 10
            ).cast("long")
            return F.when(
                index % 2 == round_num % 2, (digit + shift) % moduli[index]
            ).otherwise(digit)

        return let(
            F.sha2(F.concat_ws(":", key, F.size(state), round_num, other_half), 256),
            lambda seed: F.transform(
                state, lambda digit, index: shift_digit(seed, digit, index)
            ),
        )

    rounds = F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS))
    initial_state = digits.cast("array<long>")
    return let(
        radices,
        lambda moduli: F.aggregate(
            rounds,
            initial_state,
            lambda state, round_num: apply_round(state, moduli, round_num),
        ),
    )


def cycle_walk(
    value: Column,
    permutation: Callable[[Column], Column],
    classify: Callable[[Column], Column],
) -> Column:
    """Apply ``permutation`` repeatedly until the result is in the same class as ``value``.

    This permutes each class independently. For a class containing a third of all values, the probability of
    not returning to it within the step limit is below 1e-22.
    """

    def walk(target_class: Column) -> Column:
        def advance(state: Column, n_steps: Column) -> Column:
            return F.when(
                (n_steps > 0) & (classify(state) == target_class), state
            ).otherwise(permutation(state))

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(_MAX_CYCLE_WALK_STEPS - 1)), value, advance
        )

    return let(classify(value), walk)


def rewrite_matches(
    text: Column, pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Replace all regex matches at once. ``rewrite`` maps the array of matches to an array of replacements."""

    def replace_matches(matches: Column) -> Column:
        segments = F.zip_with(
            F.split(text, pattern),
            rewrite(matches),
            lambda prefix, replacement: F.concat_ws("", prefix, replacement),
        )
        return F.when(F.size(matches) > 0, F.array_join(segments, "")).otherwise(text)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), replace_matches)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
