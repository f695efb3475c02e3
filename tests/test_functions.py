from datetime import datetime

import pytest

from weektally.functions.export_names import (
    base_name,
    export_name,
    export_name_at,
    export_time,
    folder_name,
)
from weektally.functions.text import ascii_lower, int_or_zero, is_blank


def apply_to_values(spark, column_fn, values, dtype="string") -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return dict(df.select("value", column_fn(df.value)).collect())


def test_int_or_zero_parses_only_plain_32_bit_integers(spark):
    invalid = [
        "2147483648",
        "-2147483649",
        "1,000",
        "abc",
        "",
        None,
        "1.5",
        "90.",
        "1e3",
        "1_000",
    ]
    invalid += ["0x1F", "30L", "+", "1 2", "\u00a030", "\uff16", "\x0142", "42\x85"]
    expected = dict.fromkeys(invalid, 0) | dict.fromkeys(
        ["42", " 42 ", "+42", "\x0b42\r\n"], 42
    )
    expected |= {
        "0" * 40 + "42": 42,
        "-7": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    assert apply_to_values(spark, int_or_zero, expected) == expected


def test_is_blank_matches_null_empty_and_ascii_whitespace(spark):
    expected = {
        None: True,
        "": True,
        " \t\n\x0b\x0c\r": True,
        "\u00a0": False,
        " x ": False,
    }
    assert apply_to_values(spark, is_blank, expected) == expected


def test_ascii_lower_preserves_non_ascii_letters(spark):
    expected = {"AbZ": "abz", "\u212a\u0130\u00c4": "\u212a\u0130\u00c4"}
    assert apply_to_values(spark, ascii_lower, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_export_names_are_independent_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    names = {
        datetime(
            2024, 2, 4, 14, 5, 9, 999999
        ): "Appliveconnections-04-02-2024-14-05-09.csv",
        datetime(2024, 3, 10, 2, 30): "Appliveconnections-10-03-2024-02-30-00.csv",
        datetime(987, 12, 31): "Appliveconnections-31-12-0987-00-00-00.csv",
    }
    assert {exported_at: export_name(exported_at) for exported_at in names} == names
    assert apply_to_values(spark, export_name_at, [*names, None], "timestamp_ntz") == {
        **names,
        None: None,
    }
    timestamps = {
        name: exported_at.replace(microsecond=0) for exported_at, name in names.items()
    }
    assert apply_to_values(spark, export_time, timestamps) == timestamps


def test_custom_prefix_is_treated_as_literal(spark):
    exported_at = datetime(2024, 2, 4, 14, 5, 9)
    assert export_name(exported_at, "100%.x") == "100%.x-04-02-2024-14-05-09.csv"
    expected = {
        export_name(exported_at, "100%.x"): exported_at,
        export_name(exported_at, "100%ax"): None,
    }
    assert (
        apply_to_values(spark, lambda path: export_time(path, "100%.x"), expected)
        == expected
    )


def test_export_time_is_null_for_invalid_names(spark):
    timestamps = ["30-02-2024-00-00-00", "01-13-2024-00-00-00", "00-01-2024-00-00-00"]
    timestamps += ["01-01-2024-24-00-00", "01-01-2024-00-00-60"]
    timestamps += ["1-01-2024-00-00-00", "01-01-0000-00-00-00"]
    valid_name = export_name(datetime(2024, 1, 1))
    paths = [f"Appliveconnections-{timestamp}.csv" for timestamp in timestamps]
    paths += [
        valid_name + "\n",
        valid_name + ".tmp",
        "x" + valid_name,
        valid_name.lower(),
        valid_name + "/",
        "",
        None,
    ]
    assert set(apply_to_values(spark, export_time, paths).values()) == {None}


def test_paths_split_at_the_last_slash(spark):
    paths = ["a/b/c", "c", "/c", "a/", "a\n/b//c", ""]
    assert apply_to_values(spark, folder_name, paths) == {
        p: p.rpartition("/")[0] for p in paths
    }
    assert apply_to_values(spark, base_name, paths) == {
        p: p.rpartition("/")[2] for p in paths
    }
