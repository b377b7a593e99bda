"""The file-in, file-out runners give the same results as the table jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally import jobs
from tally.queries import records, text
from tally.sources.tables import read_table


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("inputs")
    out = {}
    for table in ("text_lines", "weather_lines", "sales_csv", "listen_log"):
        path = str(root / table)
        read_table(spark, sf001, table, "line").write.text(path)
        out[table] = path
    path = str(root / "posts")
    # One post per line: line breaks inside a post become spaces in this copy.
    read_table(spark, sf001, "posts", "text").where(F.col("text").isNotNull()).select(
        F.regexp_replace("text", r"\r\n|\r|\n", " ").alias("text")
    ).write.text(path)
    out["posts"] = path
    return out


def kv(spark, path):
    return sorted(r["value"] for r in spark.read.text(path).collect())


def test_word_count_runner(spark, sf001, folders, tmp_path):
    out = str(tmp_path / "wc")
    counters = jobs.run_word_count(spark, folders["text_lines"], out)
    want = text.word_count(spark, sf001).collect()
    assert kv(spark, out) == sorted(f"{r['word']}\t{r['cnt']}" for r in want)
    assert counters["input_words"] == sum(r["cnt"] for r in want)
    with pytest.raises(Exception):
        jobs.run_word_count(spark, folders["text_lines"], out)


def test_word_count_runner_with_skip_file(spark, sf001, folders, tmp_path):
    patterns = [r["pattern"] for r in read_table(spark, sf001, "skip_patterns").orderBy("line_no").collect()]
    skip = tmp_path / "skip.txt"
    skip.write_text("\n".join(patterns) + "\n")
    out = str(tmp_path / "wc2")
    counters = jobs.run_word_count(spark, folders["text_lines"], out, case_sensitive=False, skip_file=str(skip))
    assert counters["input_words"] == text.total_words(spark, sf001).first()["input_words"]


def test_listeners_and_sales_runners(spark, sf001, folders, tmp_path):
    out = str(tmp_path / "ul")
    counters = jobs.run_unique_listeners(spark, folders["listen_log"], out)
    assert counters["invalid_records"] == records.invalid_listen_records(spark, sf001).first()["invalid_records"]
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert [int(x.split("\t")[0]) for x in lines] == sorted(int(x.split("\t")[0]) for x in lines)
    out = str(tmp_path / "sales")
    counters = jobs.run_sales_per_country(spark, folders["sales_csv"], out, quarantine_path=str(tmp_path / "sq"))
    assert spark.read.parquet(str(tmp_path / "sq")).count() == counters["malformed_lines"]
    want = records.sales_per_country(spark, sf001).collect()
    assert kv(spark, out) == sorted(f"{r['country']}\t{r['cnt']}" for r in want)
    assert counters["malformed_lines"] == records.sales_malformed_lines(spark, sf001).count()


def test_extreme_days_runner_replaces_output(spark, sf001, folders, tmp_path):
    out = str(tmp_path / "ed")
    jobs.run_extreme_days(spark, folders["weather_lines"], out)
    counters = jobs.run_extreme_days(spark, folders["weather_lines"], out, quarantine_path=str(tmp_path / "q"))
    assert len(kv(spark, out)) == records.extreme_days(spark, sf001).count()
    assert counters["malformed_lines"] == spark.read.parquet(str(tmp_path / "q")).count()


def test_hashtag_chain_runners(spark, folders, tmp_path):
    counts = str(tmp_path / "hc")
    jobs.run_hashtag_count(spark, folders["posts"], counts)
    top = str(tmp_path / "top")
    counters = jobs.run_top_ten(spark, counts, top, quarantine_path=str(tmp_path / "tq"))
    assert counters["malformed_lines"] == spark.read.parquet(str(tmp_path / "tq")).count()
    lines = [r["value"] for r in spark.read.text(top).collect()]
    assert len(lines) == 10
    values = [int(x.split("\t")[-1]) for x in lines]
    assert values == sorted(values, reverse=True) and len(set(values)) == 10


def test_sentiment_runner(spark, sf001, folders, tmp_path):
    lex_rows = read_table(spark, sf001, "lexicon_lines").collect()
    pos, neg = tmp_path / "pos.txt", tmp_path / "neg.txt"
    pos.write_text("\n".join(r["line"] for r in sorted(lex_rows, key=lambda r: r["line_no"]) if r["list_name"] == "positive") + "\n")
    neg.write_text("\n".join(r["line"] for r in sorted(lex_rows, key=lambda r: r["line_no"]) if r["list_name"] == "negative") + "\n")
    out = str(tmp_path / "hs")
    jobs.run_hashtag_sentiment(spark, folders["posts"], out, str(pos), str(neg), lowercase=True)
    got = {x.rsplit("\t", 1)[0]: float(x.rsplit("\t", 1)[1]) for x in kv(spark, out)}
    assert got and all(-1.0 <= v <= 1.0 for v in got.values())
    assert all(t == t.lower() for t in got)


def test_bigram_runner(spark, sf001, folders, tmp_path):
    out = str(tmp_path / "bg")
    jobs.run_bigram_count(spark, folders["text_lines"], out)
    want = text.bigram_count(spark, sf001).collect()
    assert kv(spark, out) == sorted(f"{r['w1']}\t\t+{r['w2']}\t{r['cnt']}" for r in want)


def test_runners_stop_on_malformed_lines_when_asked(spark, tmp_path):
    # Short and broken lines made up for the test.
    for name, run, line in (
        ("sales", jobs.run_sales_per_country, "a,b,c"),
        ("weather", jobs.run_extreme_days, "short"),
        ("counts", jobs.run_top_ten, "#tag\tmany"),
    ):
        source = str(tmp_path / name)
        spark.createDataFrame([(line,)], "value string").write.text(source)
        assert run(spark, source, str(tmp_path / f"{name}-drop"))["malformed_lines"] == 1
        with pytest.raises(Exception, match="malformed"):
            run(spark, source, str(tmp_path / f"{name}-fail"), on_malformed="fail")


def test_extreme_days_runner_one_per_day(spark, sf001, folders, tmp_path):
    out = str(tmp_path / "days")
    jobs.run_extreme_days(spark, folders["weather_lines"], out, one_per_day=True)
    assert len(kv(spark, out)) == records.extreme_days_one_per_day(spark, sf001).count()
