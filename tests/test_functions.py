"""Column expression tests, mostly against plain Python on all short strings of a small alphabet."""

import datetime
import itertools
import re

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyworks.functions import numbers, paths, text, times, vectors
from tests.awkward import INVALID_INTEGERS
from tests.support import create_df, collect_sorted_rows, settings

LONG_MAX = 2**63 - 1


def input_column() -> Column:
    """Return the column that holds the input values in :func:`evaluate`."""
    return col("value")


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    products = (
        itertools.product(alphabet, repeat=length) for length in range(max_length + 1)
    )
    return ["".join(chars) for chars in itertools.chain(*products)]


@pytest.mark.parametrize("separator", [" ", "\t", "|", "."])
def test_split_fields_drops_only_trailing_empty_fields(spark, separator):
    def reference_split(value: str) -> list[str]:
        fields = value.split(separator)
        while value and fields and fields[-1] == "":
            fields.pop()
        return fields

    inputs = generate_all_strings(f"a\n{separator}", 5)
    actual = evaluate(spark, text.split_fields(input_column(), separator), inputs)
    assert actual == list(map(reference_split, inputs))


def test_split_fields_requires_single_character_separator(spark):
    with pytest.raises(ValueError, match="one character"):
        text.split_fields(input_column(), "::")


def test_words_splits_only_on_spaces_and_line_endings(spark):
    inputs = generate_all_strings("a \n\r\t", 4)
    expected = [re.findall("[^ \n\r]+", value) for value in inputs]
    assert evaluate(spark, text.words(input_column()), inputs) == expected


def test_tokenize_words_keeps_diacritics_and_splits_on_non_alphanumerics(spark):
    actual = evaluate(spark, text.tokenize_words(input_column()), ["éa,b_2 学生😀x ½"])
    assert actual == [["éa", "b", "2", "学生", "x", "½"]]


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert evaluate(spark, text.ascii_lower(input_column()), ["A.Test", "ÉA", ""]) == [
        "a.test",
        "Éa",
        "",
    ]


def test_unicode_lower_matches_python_lower(spark):
    inputs = ["TITLE", "İI", "ΟΔΟΣ", "É", "ẞ", "𐐀"]
    assert evaluate(spark, text.unicode_lower(input_column()), inputs) == [
        value.lower() for value in inputs
    ]


def test_join_fields_uses_placeholder_for_null(spark):
    joined = text.join_fields("\t", lit(1), input_column(), lit("z"))
    assert evaluate(spark, joined, [None, ""]) == ["1\t\\N\tz", "1\t\tz"]


def test_parse_integer_accepts_signs_leading_zeros_and_full_bigint_range(spark):
    inputs = ["0", "+7", "-0", "0" * 40 + "12", str(LONG_MAX), str(-LONG_MAX - 1)]
    assert evaluate(spark, numbers.parse_integer(input_column()), inputs) == list(
        map(int, inputs)
    )


def test_parse_integer_returns_null_for_invalid_input(spark):
    inputs = [*INVALID_INTEGERS, "12\n", "+-1", str(LONG_MAX + 1), None]
    assert set(evaluate(spark, numbers.parse_integer(input_column()), inputs)) == {None}


def test_exact_sum_carries_correctly_with_mixed_signs(spark):
    boundary_values = [
        0,
        1,
        -1,
        2**22 - 1,
        2**22,
        -(2**22),
        2**44 - 1,
        -(2**44),
        LONG_MAX,
        -LONG_MAX - 1,
    ]
    groups = itertools.product(boundary_values, repeat=3)
    groups = [values for values in groups if -LONG_MAX - 1 <= sum(values) <= LONG_MAX]
    rows = [
        row
        for key, (a, b, c) in enumerate(groups)
        for row in [(key, a, 0), (key, b, c)]
    ]
    grouped = create_df(spark, "key int, a bigint, b bigint", rows).groupBy("key")
    assert collect_sorted_rows(grouped.agg(numbers.exact_sum("a", "b"))) == list(
        enumerate(map(sum, groups))
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sums_raise_only_if_final_result_overflows(spark, ansi):
    exact_sum = numbers.exact_sum("value")
    decimal_sum = numbers.to_bigint(F.sum(numbers.to_wide_decimal(input_column())))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for sum_expr, overflow_values in itertools.product(
            [exact_sum, decimal_sum], [[LONG_MAX, 1], [-LONG_MAX, -2]]
        ):
            assert evaluate(
                spark, sum_expr, [LONG_MAX, LONG_MAX, -LONG_MAX], "bigint"
            ) == [LONG_MAX]
            with pytest.raises(SparkRuntimeException, match="beyond 64 bits"):
                evaluate(spark, sum_expr, overflow_values, "bigint")


def test_time_functions_use_utc_and_handle_pre_epoch_timestamps(spark):
    epoch_millis = [-1, 0, 1_709_251_199_999, 1_709_251_200_000]
    days = ["1969-12-31", "1970-01-01", "2024-02-29", "2024-03-01"]
    days = [datetime.date.fromisoformat(day) for day in days]
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert (
            evaluate(spark, times.utc_day(input_column()), epoch_millis, "bigint")
            == days
        )
        months = evaluate(
            spark, times.utc_month(input_column()), epoch_millis, "bigint"
        )
        hours = evaluate(
            spark,
            times.period_of_day(input_column(), times.HOUR),
            epoch_millis,
            "bigint",
        )
    assert months == [day.replace(day=1) for day in days]
    assert hours == [23, 0, 23, 0]


def test_file_stem_returns_name_before_first_dot(spark):
    file_paths = ["in/1.txt", "a.b/4.v2.txt", "readme", "x y+z%.txt"]
    assert evaluate(spark, paths.file_stem(input_column()), file_paths) == [
        "1",
        "4",
        "readme",
        "x y+z%",
    ]


def test_is_hidden_checks_every_path_segment(spark):
    file_paths = ["_a", "a/.b", "a/_b/c", "a_/b.c"]
    assert evaluate(spark, paths.is_hidden(input_column()), file_paths) == [
        True,
        True,
        True,
        False,
    ]


def test_multiply_by_matrix_ignores_extra_vector_elements(spark):
    product = vectors.multiply_by_matrix(
        input_column(), np.array([[1.0, 0.5, 0.0], [2.0, 0.0, -1.0]])
    )
    assert evaluate(spark, product, [[2.0, 3.0, 9.0]], "array<double>") == [
        [8.0, 1.0, -3.0]
    ]
