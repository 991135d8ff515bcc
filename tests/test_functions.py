import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from gutlake.functions import ids
from gutlake.functions.literals import double_array, text_array
from gutlake.functions.names import folder_name, is_table_name
from gutlake.functions.probability import probability_at_least_one, two_sided_normal_p


@pytest.fixture
def applied(spark):
    def apply(function, values, data_type="string") -> dict:
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return dict(df.select("x", function("x")).collect())

    return apply


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            ids.is_well_formed,
            {"A1C-M": True, "C-R": True, "\nÜC-M": True, "A11-M": False, "A1C-m": False}
            | {
                "A1C-M ": False,
                "A1C-M\n": False,
                "A1Ü-M": False,
                "-M": False,
                "": False,
            },
        ),
        (
            lambda x: ids.stem(x, "M"),
            {
                "A1C-M": "A1C",
                "A-M-M": "A-M",
                "A1C-G": "A1C-G",
                "A-M\n": "A-M\n",
                None: None,
            },
        ),
        (
            lambda x: ids.drop_last_chars(x, 3),
            {"A1C-M": "A1", "ÜÜÜÜ": "Ü", "C-M": "", "M": ""},
        ),
        (
            ids.sampling_of,
            {"D1_01F": "D1_01", "FD1_01FFF": "FD1_01", "D1f": "D1f", "F": ""},
        ),
    ],
)
def test_text_functions(applied, function, cases):
    assert applied(function, cases) == cases


def test_folder_names_are_safe_and_distinct(applied):
    edge_case_ids = [
        "",
        "..",
        "a/b",
        "a_b ",
        "_x",
        "P1\n",
        "Ü",
        "ü",
        "x" * 300,
        "x" * 301,
        "id-.1",
    ]
    names = applied(folder_name, ["P000001", "P000120-B", *edge_case_ids])

    assert (names["P000001"], names["P000120-B"]) == ("P000001", "P000120-B")
    assert len(set(names.values())) == len(names)
    for name in names.values():
        assert name[0].isalnum() and len(name) <= 100
        assert is_table_name(name.replace("-", "").replace(".", ""))


def test_array_literals_preserve_values(spark):
    texts = ["", "it's", "\\n", "${env:HOME}", "\U0001f415"]
    numbers = [0.1, -1e-300, 1 / 3]
    row = (
        spark.range(1)
        .select(text_array(texts), double_array(numbers), text_array([]))
        .first()
    )
    assert list(row) == [texts, numbers, []]


def test_two_sided_normal_p_matches_erfc(applied):
    p_values = applied(
        two_sided_normal_p, [step / 8 for step in range(-80, 81)] + [1e4], "double"
    )
    for z, p in p_values.items():
        assert p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-14, rel=0)


def test_probability_at_least_one_matches_exact_hypergeometric(spark):
    cases = [
        (successes, total, draws)
        for total in (1, 30, 100, 130, 12_345, 10**12)
        for draws in (1, 25, 100, 10_000)
        for successes in (1, 2, 5, 29, 30, 900)
        if max(successes, draws) <= total
    ]
    df = spark.createDataFrame(cases, "marked long, total long, draws int")
    result_df = df.withColumn("chance", probability_at_least_one(*map(col, df.columns)))
    for successes, total, draws, probability in result_df.collect():
        expected = 1 - Fraction(
            math.comb(total - draws, successes), math.comb(total, successes)
        )
        assert probability == pytest.approx(float(expected), abs=1e-11, rel=0)
