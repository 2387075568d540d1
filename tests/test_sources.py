"""Test line numbering, strict parsing and sentiment scorers against hand-computed values."""

from __future__ import annotations

import gzip
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unhex

from tallyweave.functions import binary, numbers, text, times, xml
from tallyweave.operators.sentiment import (
    external_model_scorer,
    add_sentiment_labels,
    lexicon_scorer,
)
from tallyweave.sources.lines import read_lines, scan_lines
from tallyweave.sources.messages import numeric_messages
from tallyweave.sources.songs import catalogue, dictionary
from tallyweave.sources.tables import SCHEMAS, read_table
from tallyweave.sources.user_dump import user_lines
from tests.odd_tables import TABLES
from tests.support import (
    assert_rows_equal,
    frame,
    physical_plan,
    collect_rows,
    settings,
)


def assert_maps(spark, function, expected: dict, input_type: str = "string") -> None:
    inputs = frame(spark, zip(expected), f"given {input_type}")
    assert_rows_equal(inputs.select("given", function(col("given"))), expected.items())


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path):
    lines = ["" if n % 7 == 0 else f"{n} " + "é" * (n % 90) for n in range(900)]
    (tmp_path / "part-0.txt").write_bytes("\r\n".join(lines[:500]).encode())
    (tmp_path / "part-1.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[500:600]).encode())
    )
    (tmp_path / "part-2.txt").write_bytes("\n".join([*lines[600:], ""]).encode())
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "5000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, split_conf):
        assert_rows_equal(read_lines(spark, str(tmp_path)), enumerate(lines))
        scanned = scan_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [row.line for row in scanned] == lines


def test_numbers_are_parsed_strictly(spark):
    rejected = dict.fromkeys(
        ["", " ", "1d", "0x10", "Infinity", "nan", "3,5", "7\n", "٣", None]
    )
    assert_maps(
        spark,
        numbers.decimal_number,
        {" 7 ": 7.0, "-.5e1": -5.0, "012": 12.0, **rejected},
    )
    assert_maps(
        spark, numbers.whole_number, {"+5": 5, " 5": None, str(2**63): None, **rejected}
    )
    assert_maps(
        spark, numbers.numeric_id, {"007": 7, "-7": None, "1" * 19: None, **rejected}
    )
    assert_maps(spark, numbers.band, {-1: -10, 0: 0, 39: 30, None: None}, "int")


@pytest.mark.parametrize(
    ("reader", "table", "complaint"),
    [
        (user_lines, "user_dump", "bad score of user 2"),
        (numeric_messages, "kv_messages", "not a number"),
        (catalogue, "song_lines", "malformed line 12"),
        (dictionary, "tag_lines", "malformed line 12"),
    ],
)
def test_strict_reader_fails_only_on_malformed_rows(
    spark, odd_dir, reader, table, complaint
):
    valid_df = frame(
        spark, TABLES[table][: 4 if table == "user_dump" else 3], SCHEMAS[table]
    )
    assert reader(valid_df, strict=True).count() == reader(valid_df).count() > 0
    with pytest.raises(Exception, match=complaint):
        reader(read_table(spark, odd_dir, table), strict=True).collect()


def test_timestamps_and_dates_use_utc(spark):
    leap_day = {"2020-02-29T23:59:59.999": datetime(2020, 2, 29, 23, 59, 59, 999_000)}
    invalid = dict.fromkeys(
        ["2021-02-29T00:00:00.000", "2021-01-01T24:00:00.000", "2021-01-01"]
    )
    assert_maps(spark, times.utc_time_with_millis, {**leap_day, **invalid})
    expected_dates = {
        datetime(2021, 4, 1, 23, 59, 59, 999_999): date(2021, 4, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000): date(1969, 12, 31),
    }
    assert_maps(spark, times.utc_date, expected_dates, "timestamp")


def test_integers_round_trip_through_four_byte_encoding(spark):
    encoded = {300: "0000012C", -1: "FFFFFFFF", 0: "00000000", -(2**31): "80000000"}
    assert_maps(
        spark, lambda number: F.hex(binary.int_to_bytes(number)), encoded, "int"
    )
    decoded = {hex_str: number for number, hex_str in encoded.items()}
    assert_maps(spark, lambda hex_str: binary.bytes_to_int(unhex(hex_str)), decoded)


def test_xml_attribute_extraction_and_entity_decoding(spark):
    expected_ids = {
        '<row AccountId="1" Id="2" />': "2",
        '<row Id="1"Id="2" Id="cut off': "2",
        '<row About="my Id=" Name="3" />': None,
        '<row id="1" Id ="2" />': None,
    }
    assert_maps(
        spark,
        lambda line: xml.get_attribute(xml.extract_attribute_pairs(line), "Id"),
        expected_ids,
    )
    escaped = {
        "&amp;lt;": "&lt;",
        "&#233;&#x1F642;": "é🙂",
        "&#0;&copy;&": "&#0;&copy;&",
        "": "",
    }
    assert_maps(spark, xml.decode_entities, escaped)


def test_tokenization_and_keyword_matching(spark):
    expected_tokens = {
        "It's SÜSS, 2day!": ["it", "s", "süss", "2day"],
        "ΟΔΟΣ.Α": ["οδος", "α"],
        "…": [],
    }
    assert_maps(spark, text.words, expected_tokens)
    expected_matches = {
        "#A.B": True,
        "a.b": True,
        "aXb": False,
        "a.bé": False,
        "𝒜a.b": False,
        None: None,
    }
    assert_maps(
        spark, lambda post: text.contains_keyword(post, ["a.b"]), expected_matches
    )
    with pytest.raises(ValueError, match="keywords"):
        text.contains_keyword(col("text"), "one string")


def test_joined_and_inlined_lexicons_give_same_classes(spark, odd_dir):
    posts, lexicon = (
        read_table(spark, odd_dir, name) for name in ("posts", "sentiment_lexicon")
    )
    inlined = add_sentiment_labels(posts, lexicon_scorer(lexicon)).select("seq", "cls")
    join_scorer = lexicon_scorer(lexicon, max_inline_words=2)
    joined = add_sentiment_labels(posts, join_scorer).select("seq", "cls")
    assert "Exchange" not in physical_plan(inlined)
    assert_rows_equal(joined, collect_rows(inlined))


def test_external_model_with_custom_labels(spark):
    def load_model():
        return lambda sentences: [len(sentence) for sentence in sentences]

    posts = frame(
        spark, zip(["abc. The rest is ignored", "?", " ", None]), "text string"
    )
    labelled = add_sentiment_labels(
        posts, external_model_scorer(load_model), labels="ABCDE-"
    )
    assert_rows_equal(labelled.drop("text"), [(3, "D"), (0, "A"), (5, "-"), (5, "-")])

    out_of_range_df = frame(spark, [("class six",)], "text string")
    with pytest.raises(Exception, match="classes from 0 to 4"):
        add_sentiment_labels(
            out_of_range_df, external_model_scorer(load_model)
        ).collect()
