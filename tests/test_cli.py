"""End-to-end tests for CLI commands, chained as they would be in production."""

import pyarrow.parquet as pq
import pytest

from tests.support import get_data_dir, posts, rows
from tonewatch.cli import main
from tonewatch.sources.keyed_table import read_current_rows
from tonewatch.sources.tables import get_table_path


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Return a CLI runner that expands @name to an input table and %name to a temp directory."""

    def resolve_arg(arg: str) -> str:
        if arg.startswith("@"):
            return get_table_path(get_data_dir("sf0.001"), arg[1:])
        return str(tmp_path / arg[1:]) if arg.startswith("%") else arg

    def run_command(command: str) -> str:
        main([resolve_arg(arg) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_ingest_to_dashboard(spark, run, tmp_path):
    run(
        "ingest-forum --posts @forum_posts --log %log --communities movies gaming --limit 3"
    )
    run(
        "ingest-tweets --pages @tweet_pages --log %log --topics cryptocurrency --limit 2"
    )
    run(
        "score --log %log --output %store --lexicon @tone_lexicon --start earliest --once"
        " --source-option maxFilesPerTrigger=99 --table tones --to %index --log-name all"
    )
    published_count = read_current_rows(spark, str(tmp_path / "log")).count()
    assert (
        published_count
        == read_current_rows(spark, str(tmp_path / "store/results")).count()
        > 0
    )
    assert (
        published_count
        == spark.table("tones").count()
        == spark.read.json(str(tmp_path / "index/results")).count()
    )
    assert "Repaired 0" in run("replay --store %store")
    run("index-words --results %store/results --word-index %words")
    assert "twitter_" in run(
        "search --word-index %words --where source=twitter Cryptocurrency"
    )

    assert "reddit_" in run("peek --log %log")
    assert "batch=" in run("compact --results %store/results")
    assert "twitter_" in run("search --results %store/results Cryptocurrency")
    assert "twitter" in run(
        "live dashboard --results %store/results --output %live --once"
    )
    panels = run(
        "dashboard --results %store/results --stop-words @stop_words --output %panels"
    )
    assert f"|{published_count}|" in panels.replace(" ", "")
    assert "keyword" in run("show %panels")
    assert f"|{published_count}|0|" in run("progress --output %store").replace(" ", "")
    assert "twitter_" in run("search --word-index %words --fuzzy Cryptocurrnecy")
    assert "twitter_" in run("search --results %store/results --phrase Cryptocurrency")


def test_store_maintenance_lookup_and_erasure_commands(spark, run):
    log = "--log @stream_records"
    lexicon = "--lexicon @tone_lexicon"
    run(f"score {log} --output %store {lexicon} --once --table mended")
    assert "missing" in run(
        f"reconcile {log} --store %store --weights @classifier_weights"
    )
    assert "; 0 still fail" in run(f"rescore --store %store {lexicon}")
    assert "wirefeed_bot" in run("lookup --results %store/results user_id wirefeed_bot")

    count_before = spark.table("mended").count()
    run("erase --results %store/results --authors wirefeed_bot")
    assert "missing" not in run(
        f"reconcile {log} --store %store {lexicon} --authors wirefeed_bot"
    )
    assert 0 < spark.table("mended").count() < count_before
    assert spark.table("mended").filter("user_id = 'wirefeed_bot'").isEmpty()

    run(f"upsert {log} --output %current {lexicon} --buckets 2")
    assert "batch=" in run("compact --results %current") and "inserted" in run(
        "show %current"
    )


def test_landed_lines_are_loaded_and_ingested_once(spark, run, tmp_path):
    lines_df = spark.read.parquet(
        get_table_path(get_data_dir("sf0.001"), "landed_lines")
    )
    for feed in ("posts", "tweets"):
        lines_df.filter(lines_df.feed == feed).select("line").write.text(
            str(tmp_path / feed)
        )
    assert "reason" in run("load-landed posts --lines %posts --output %typed")

    log_counts = []
    for _ in range(2):
        run(
            "ingest-new --posts %posts --pages %tweets --format json --log %log --state %state"
        )
        log_counts.append(read_current_rows(spark, str(tmp_path / "log")).count())
    assert log_counts[0] == log_counts[1] > 0


def test_backfills_and_exports_date_range(run):
    date_args = "--first-day 2024-02-12 --last-day 2024-02-25"
    assert "Rebuilt" in run(
        f"backfill --log @stream_records {date_args} --output %days --weights @classifier_weights"
    )
    assert "indexed" in run(
        f"export --results %days/table=results {date_args} --to %index --log-name a --output %sent"
    )


def test_report_runs_plan_by_name(run):
    assert "positive" in run(
        f"report sentiment_distribution --data {get_data_dir('sf0.001')}"
    )


def test_live_job_reports_missing_input(run):
    with pytest.raises(SystemExit, match="--results"):
        run("live sessions --output %live")


def test_score_requires_scorer(run):
    with pytest.raises(SystemExit, match="Choose a scorer"):
        run("score --log %log --output %store")


def test_run_all_skips_corrupt_file_and_ingests_it_after_repair(spark, run, tmp_path):
    posts(spark, {"id": "a"}).write.parquet(str(tmp_path / "posts/movies"))
    # Simulate a corrupt Parquet file.
    (tmp_path / "posts/gaming.parquet").write_text("cut short")
    command = (
        "run-all --posts %posts --pages %none --output %all --lexicon @tone_lexicon"
    )
    assert "gaming.parquet" in run(command)
    pq.write_table(
        posts(spark, {"id": "b", "subreddit": "gaming"}).toArrow(),
        tmp_path / "posts/gaming.parquet",
    )
    assert "gaming.parquet" not in run(command)
    stored_df = read_current_rows(spark, str(tmp_path / "all/store/results"))
    assert rows(stored_df, "id") == [("reddit_a",), ("reddit_b",)]
