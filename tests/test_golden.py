"""Hand-computed cases for the tokenisers, parsers and jobs, including the odd
rows the large tables rarely hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.functions import text as T
from tally.operators import text as X
from tally.plans import hashtags as H
from tally.plans import records as P
from tally.plans import words as W
from tally.sources import kv_text as KV
from tally.sources import side_files as SF


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


# Made-up lines covering the white-space cases of both tokenisers.
LINES = ["", "  ", " a  b ", "a\tb c\t", "a\x0bb\xa0c", None]


def test_word_and_space_tokens(lines_df):
    df = lines_df(LINES).select(T.words("line").alias("w"), T.space_tokens("line").alias("t"), T.space_token_count("line").alias("n"))
    got = [tuple(r) for r in df.collect()]
    assert [g[0] for g in got] == [[], [], ["a", "b"], ["a", "b", "c"], ["a\x0bb\xa0c"], None]
    assert [g[1] for g in got] == [[""], [], ["", "a", "", "b"], ["a\tb", "c\t"], ["a\x0bb\xa0c"], None]
    assert [g[2] for g in got[:5]] == [1, 0, 4, 2, 1]


def test_split_lines(lines_df):
    df = lines_df(["a\r\nb\rc\n\nd\n", "", "x\n", None]).select(T.split_lines("line").alias("l"))
    assert [r["l"] for r in df.collect()] == [["a", "b", "c", "", "d"], [""], ["x"], None]


def test_bigram_count(lines_df):
    df = W.bigram_count(lines_df(["a b a b", " a  b ", "solo", "", "  ", None]))
    assert rows(df) == sorted([("a", "b", 2), ("b", "a", 1), ("", "a", 1), ("a", "", 1), ("", "b", 1)])


def test_word_count_skip_modes(lines_df):
    lines = lines_df(["Red fox, red hen.", "Go to town!"])
    pats = [r"\.", ",", "!", "to", "Red"]
    assert sum(r["cnt"] for r in W.word_count(lines).collect()) == 7
    assert rows(W.word_count(lines, skip_patterns=pats)) == sorted(
        [("Go", 1), ("fox", 1), ("hen", 1), ("red", 1), ("wn", 1)]
    )
    lower, total = W.word_count_with_total(lines, case_sensitive=False, skip_patterns=pats)
    assert rows(lower) == sorted([("fox", 1), ("go", 1), ("hen", 1), ("red", 2), ("wn", 1)])
    assert total.first()["input_words"] == 6


def test_scrub_order(lines_df):
    df = lines_df(["abc"])
    assert X.scrub(df, "line", ["ab", "bc"]).first()["line"] == "c"
    assert X.scrub(df, "line", ["bc", "ab"]).first()["line"] == "a"


def test_total_words_empty(spark):
    empty = spark.createDataFrame([], "line string")
    assert X.total_words(empty, "line").first()["input_words"] == 0


ACCEPTED = ["#a", "##a", "#A-b_9", "#-", "\t#a"]
REJECTED = ["#", "#a,", "a#b", "#a#b", "#a:b", "#é", "＃a", "\t\t#a"]


def test_hashtag_tokens(lines_df):
    df = lines_df(ACCEPTED + REJECTED).select("line", T.is_hashtag(F.col("line")).alias("ok"))
    assert {r["line"]: r["ok"] for r in df.collect()} == {**{a: True for a in ACCEPTED}, **{r: False for r in REJECTED}}


def test_hashtags_in_text_equals_token_rule(lines_df):
    texts = [" ".join(ACCEPTED + REJECTED), "x #a\n#b \r\n\t#c #d\r#e  ", "#a #a #A", "a\n\n#z\n", None]
    df = lines_df(texts, "text")
    fast = rows(H.hashtag_count(df))
    slow = (
        X.to_lines(df, "text")
        .select(F.explode(T.hashtags_of_tokens(T.space_tokens("line"))).alias("hashtag"))
        .groupBy("hashtag")
        .count()
    )
    assert fast == rows(slow)
    assert dict(rows(H.hashtag_count(lines_df(["#a #a #A"], "text")))) == {"#a": 2, "#A": 1}


def test_top_hashtag_tie_modes(spark):
    counts = spark.createDataFrame(
        [("#a", 5), ("#b", 5), ("#c", 3), ("#d", 3), ("#e", 1)], "hashtag string, cnt bigint"
    )
    assert [tuple(r) for r in H.top_hashtags(counts, 2, "collapse").orderBy(F.desc("cnt")).collect()] == [
        ("#b", 5),
        ("#d", 3),
    ]
    assert [tuple(r) for r in H.top_hashtags(counts, 2, "keep").orderBy("rank").collect()] == [
        (1, "#a", 5),
        (2, "#b", 5),
    ]


def test_count_file_parse(lines_df):
    df = lines_df(["#a\t5", "#b\t5", "#c\t3", "#d\t3", "#e\t1", "notab", "#f\tx", "\t7", "#g\t 5", "#h\t99999999999", "#i\t+2\textra"])
    df = df.withColumn("source_file", F.lit("f")).withColumn("line_no", F.monotonically_increasing_id())
    parsed = {r["line"]: (r["key"], r["cnt"], r["valid"]) for r in P.count_file_parse(df).collect()}
    assert "notab" not in parsed
    assert parsed["#f\tx"] == ("#f", None, False)
    assert parsed["\t7"] == ("", 7, True)
    assert parsed["#g\t 5"][2] is False and parsed["#h\t99999999999"][2] is False
    assert parsed["#i\t+2\textra"] == ("#i", 2, True)
    reasons = {r["line"]: r["reason"] for r in P.count_file_rejects(df).collect()}
    assert reasons == {"notab": "short", "#f\tx": "bad_count", "#g\t 5": "bad_count", "#h\t99999999999": "bad_count"}
    top = P.top_ten_hashtags(df.select("line"), k=2)
    assert rows(top) == sorted([("", 7, "\t7"), ("#b", 5, "#b\t5")])


# Invented posts and word lists for the sentiment rules.
POS = ["; note", "", "good"]
NEG = ["bad", "good"]
POSTS = ["good good #a", "bad #b #b day", "Good #A", "plain"]


@pytest.fixture
def lexicon(spark):
    lines = [("positive", w) for w in POS] + [("negative", w) for w in NEG]
    return SF.lexicon_table(spark.createDataFrame(lines, "list_name string, line string"))


@pytest.fixture
def posts(spark):
    data = [(i, i, 1, f"2026-03-01 00:00:0{i}", f"2026-03-01 00:00:0{i}", t) for i, t in enumerate(POSTS)]
    return spark.createDataFrame(data, "post_id long, author_id long, thread_id long, p string, i string, text string").select(
        "post_id", "author_id", "thread_id", F.col("p").cast("timestamp").alias("posted_at"),
        F.col("i").cast("timestamp").alias("ingested_at"), "text",
    )


def test_sentiment_lower_and_carry(posts, lexicon):
    lower = {r["hashtag"]: r["sentiment"] for r in H.hashtag_sentiment(posts, lexicon, lowercase=True).collect()}
    assert lower == pytest.approx({"#a": 3 / 5, "#b": -1 / 4})
    carry = {r["hashtag"]: r["sentiment"] for r in H.hashtag_sentiment_carry(posts, lexicon).collect()}
    assert carry == pytest.approx({"#a": 1 / 10, "#b": -1 / 7, "#A": 0 / 3})


def test_lexicon_without_negative_list(spark, tmp_path):
    pos = tmp_path / "pos.txt"
    pos.write_text("; note\n\ngood\n")
    lex = SF.lexicon_table(SF.read_word_list_files(spark, str(pos)))
    assert rows(lex) == [("good", 1)]
    with pytest.raises(Exception):
        SF.read_word_list_files(spark, str(tmp_path / "missing.txt")).collect()


# Made-up station lines, including short, non-numeric and missing readings.
WEATHER = [
    "00001 20150101  2.000  -90.00   30.00     2.2    -0.6",
    "00001 20150701  2.000  -90.00   30.00    36.1    22.0",
    "00001 20150702  2.000  -90.00   30.00    35.0    10.0",
    "00001 20150703  2.000  -90.00   30.00    36.0     9.9",
    "00001 20150704  2.000  -90.00   30.00 -9999.0 -9999.0",
    "00002 20150701  2.000  -90.00   30.00    38.5    25.0",
    "",
    "00003 20150705  2.000",
    "00003 20150706  2.000  -90.00   30.00   ERROR    12.0",
    "00003 20150707  2.000  -90.00   30.00     NaN    12.0",
]


def test_extreme_days(lines_df):
    df = lines_df(WEATHER)
    got = sorted((r["kind"], r["day"], round(r["temp"], 4)) for r in P.extreme_days(df).collect())
    assert got == sorted([
        ("Cold Day", "20150101", -0.6), ("Cold Day", "20150703", 9.9), ("Hot Day", "20150701", 36.1),
        ("Hot Day", "20150701", 38.5), ("Hot Day", "20150703", 36.0),
    ])
    one = sorted((r["kind"], r["day"], round(r["temp"], 4)) for r in P.extreme_days(df, one_per_day=True).collect())
    assert ("Hot Day", "20150701", 36.1) not in one and ("Hot Day", "20150701", 38.5) in one
    bad = df.withColumn("source_file", F.lit("f")).withColumn("line_no", F.lit(1))
    assert sorted(r["reason"] for r in P.weather_malformed_lines(bad).collect()) == ["not_number", "short"]


def test_sales_fields(lines_df):
    # Made-up sales lines: a header, quoted commas, padding and short lines.
    df = lines_df([
        "d,p,1,v,n,c,s,Country", "d,p,1,v,n,c,s,Peru,x", 'd,p,"1,200",v,n,c,Lima,Peru', "d,p,1,v,n,c,s, Peru",
        "d,p,1,v,n,c,s,,x", "d,p,1,v,n,c,s,,", "a,b", "",
    ])
    assert rows(P.sales_per_country(df)) == sorted([("Country", 1), ("Peru", 1), ("Lima", 1), (" Peru", 1), ("", 1)])
    bad = df.withColumn("source_file", F.lit("f")).withColumn("line_no", F.lit(1))
    assert sorted(r["fields"] for r in P.sales_malformed_lines(bad).collect()) == [0, 2, 7]


def test_sales_csv(lines_df):
    # Made-up CSV sales records with quoting and an unreadable price.
    df = lines_df([
        "Transaction_date,Product,Price,Payment_Type,Name,City,State,Country,A,B,C,D",
        '1/2/26,SKU-1,"1,200",Visa,"Last, First",Lima,,  Peru ,a,b,c,d',
        '1/2/26,SKU-1,300,Visa,"Say ""hi""",Lima,,Peru,a,b,c,d',
        "1/2/26,SKU-1,abc,Visa,N,Lima,,,a,b,c,d",
        "short,line",
        "",
    ])
    got = {r["country"]: (r["revenue"], r["cnt"]) for r in P.sales_revenue_per_country(df).collect()}
    assert got == {"Peru": (1500, 2), None: (0, 1)}


# Made-up listen lines, valid and malformed.
LISTENS = ["10|7|0|1|0", "10|7|1|0|0", "11|7|0|0|1", "11|8|x|y|z", "12|8|0|1|0|", "12|9|0|1|", "ab|9|0|1|0", "", "13|9|0|0|0\r"]


def test_listens(lines_df):
    df = lines_df(LISTENS)
    assert rows(P.unique_listeners(df)) == [(7, 2), (8, 2), (9, 1)]
    assert P.invalid_listen_records(df).first()["invalid_records"] == 3
    assert rows(P.unique_listeners(df, unskipped_only=True)) == [(7, 1), (8, 1), (9, 1)]


def test_kv_lines(spark, tmp_path):
    df = spark.createDataFrame(
        [("a\t\t+b", 2), ('"q"', 1), (None, 5)], "k string, v bigint"
    ).select(KV.kv_line(F.col("k"), F.col("v")).alias("line"))
    assert sorted(r["line"] for r in df.collect()) == sorted(["a\t\t+b\t2", '"q"\t1', "5"])
    f = spark.createDataFrame([(36.1, 0.0001)], "t float, s double").select(
        KV.java_float_text(F.col("t")).alias("t"), KV.java_double_text(F.col("s")).alias("s")
    ).first()
    assert (f["t"], f["s"]) == ("36.1", "1.0E-4")
    out = str(tmp_path / "kv")
    KV.write_lines(df, out)
    with pytest.raises(Exception):
        KV.write_lines(df, out)
    KV.write_lines(df.limit(1), out, mode="overwrite")
    assert KV.read_lines(spark, out).count() == 1


def test_track_ids_sort_numerically(spark, tmp_path):
    counts = spark.createDataFrame([(10, 1), (9, 2), (100, 3)], "track_id int, listeners bigint")
    lines = counts.select("track_id", KV.kv_line(F.col("track_id").cast("string"), F.col("listeners")).alias("line"))
    out = str(tmp_path / "one")
    KV.write_lines(lines, out, order=["track_id"], single_file=True)
    assert [r["value"] for r in spark.read.text(out).collect()] == ["9\t2", "10\t1", "100\t3"]


def test_fail_mode_stops_on_malformed_lines(lines_df):
    bad = lines_df(["d,p,1,v,n,c,s,Peru", "a,b"])
    assert P.sales_per_country(bad).count() == 1
    with pytest.raises(Exception, match="malformed sales line"):
        P.sales_per_country(bad, on_malformed="fail").collect()
    weather = lines_df([WEATHER[0], "", WEATHER[7]])
    assert P.extreme_days(weather).count() == 1
    with pytest.raises(Exception, match="malformed weather line"):
        P.extreme_days(weather, on_malformed="fail").collect()
    assert P.extreme_days(lines_df([WEATHER[0], ""]), on_malformed="fail").count() == 1


def test_numbered_lines_of_files(spark, tmp_path):
    from tally.sources.kv_text import read_lines_numbered

    # Made-up files with every kind of line ending.
    (tmp_path / "a.txt").write_bytes(b"x y\r\nz\rw\n\nlast\n")
    (tmp_path / "b.txt").write_bytes(b"only")
    got = sorted((r["source_file"].rsplit("/", 1)[1], r["line_no"], r["line"]) for r in read_lines_numbered(spark, str(tmp_path)).collect())
    assert got == [("a.txt", 1, "x y"), ("a.txt", 2, "z"), ("a.txt", 3, "w"), ("a.txt", 4, ""), ("a.txt", 5, "last"), ("b.txt", 1, "only")]


def test_fail_mode_for_count_lines(lines_df):
    # Made-up stored count lines: one without a tab (skipped), one with a bad count.
    ok = lines_df(["#a\t5", "notab"])
    assert [tuple(r) for r in P.top_ten_hashtags(ok, on_malformed="fail").collect()] == [("#a", 5, "#a\t5")]
    bad = lines_df(["#a\t5", "#b\tx"])
    assert P.top_ten_hashtags(bad).count() == 1
    with pytest.raises(Exception, match="malformed count line"):
        P.top_ten_hashtags(bad, on_malformed="fail").collect()
