"""Score the tone of posts, tweets and other messages, and report on the results."""

import argparse
import inspect
import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tonewatch import schemas
from tonewatch.jobs import landing
from tonewatch.jobs.backfill import DailyResults
from tonewatch.jobs.end_to_end import run_end_to_end
from tonewatch.jobs.erasure import erase_results
from tonewatch.jobs.export import IndexTarget, export_results
from tonewatch.jobs.ingest import Feed, forum_feed, ingest_files, run_ingest, tweet_feed
from tonewatch.jobs.reconcile import reconcile_results
from tonewatch.jobs.rejects import replay_rejects
from tonewatch.jobs.rescore import ErrorRetry
from tonewatch.jobs.store import CurrentResults, DailyRollup, compact_by_week
from tonewatch.jobs.summaries import refresh_dashboard
from tonewatch.jobs.term_index import TermIndex
from tonewatch.jobs.training import train_on_ratings
from tonewatch.operators import ingest
from tonewatch.operators.dashboard import sentiment_by_source
from tonewatch.operators.fuzzy import match_fuzzy
from tonewatch.operators.messages import filter_by_arrival_date
from tonewatch.operators.search import filter_results, match_phrase, match_text
from tonewatch.plans import all_plans
from tonewatch.scoring.lexicon import LexiconScorer
from tonewatch.scoring.trained import TrainedScorer
from tonewatch.scoring.transformer import (
    DEFAULT_MODEL,
    hub_scorer,
    read_model_files,
    onnx_scorer,
)
from tonewatch.scoring.verdict import CONFIDENCE_THRESHOLD, Scorer
from tonewatch.scoring.word_vectors import word_vector_scorer
from tonewatch.sources import files, landed
from tonewatch.sources.keyed_table import open_keyed_table, read_current_rows
from tonewatch.sources.message_log import MessageLog, get_batch_limit_options, open_log
from tonewatch.sources.result_table import LOOKUP_FIELDS, ResultTable
from tonewatch.sources.search_index import connector
from tonewatch.streaming.authors import AuthorSessions, ClosedSessions, NegativeStreaks
from tonewatch.streaming.dedupe import DedupedResults
from tonewatch.streaming.expiry import Expiry
from tonewatch.streaming.ingest import ScheduledIngest
from tonewatch.streaming.links import SharedLinks
from tonewatch.streaming.posts import CurrentPosts
from tonewatch.streaming.progress import (
    ScoringProgress,
    read_events,
    read_progress,
    recording_events,
)
from tonewatch.streaming.resends import deduplicate_publications
from tonewatch.streaming.runtime import run_until_stopped
from tonewatch.streaming.scoring import ResultStore, start_scoring
from tonewatch.streaming.totals import (
    DailyWordCloud,
    HourlySentiment,
    LiveDashboard,
    NegativeShareAlerts,
)

MAX_DISPLAY_ROWS = 100

# Recording where in Python each expression was built would add to every micro-batch's latency.
SESSION_DEFAULTS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# The live jobs by the input that they follow.
_LOG_JOBS = {
    "hourly": HourlySentiment,
    "alerts": NegativeShareAlerts,
    "dedupe": DedupedResults,
    "streaks": NegativeStreaks,
}
_RESULT_JOBS = {"dashboard": LiveDashboard, "sessions": AuthorSessions}

_GROUPING_JOBS = ("dedupe", "streaks", "sessions")
_EXPIRING_JOBS = ("dedupe", "streaks", "links", "sessions", "posts", "cloud")


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tonewatch").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tonewatch {args.command}")
    args.run(
        builder.config(
            map={**SESSION_DEFAULTS, **_parse_key_values(args.conf)}
        ).getOrCreate(),
        args,
    )


def ingest_forum(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the top posts of the polled listings to the message log."""
    _ingest(spark, args, forum_feed(args.communities, args.limit), args.posts)


def ingest_tweets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the newest tweets on each topic to the message log."""
    _ingest(
        spark,
        args,
        tweet_feed(ingest.create_topic_table(spark, args.topics), args.limit),
        args.pages,
    )


def ingest_new(spark: SparkSession, args: argparse.Namespace) -> None:
    """One scheduled run: publish the polls that have landed since the last run."""
    scheduled = ScheduledIngest(spark, open_log(spark, args.log), args.state)
    forum = forum_feed(args.communities, args.limit)
    tweets = tweet_feed(ingest.create_topic_table(spark, args.topics), args.limit)
    for feed, folder in ((forum, args.posts), (tweets, args.pages)):
        scheduled.run(feed, folder, args.load, args.format)


def load_landed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of JSON lines into a typed table, and quarantine the bad lines."""
    load = landing.load_posts if args.feed == "posts" else landing.load_tweets
    tables = load(landed.read_lines(spark, args.lines), args.output, args.load)
    tables.quarantine.read_load(args.load).groupBy("reason").count().show(
        truncate=False
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the message log into the result store, until stopped."""
    checkpoint = f"{args.output}/checkpoint"
    scorer = _build_scorer(spark, args)
    log = open_log(spark, args.log)
    store = _store(spark, args, args.output)
    figures = ScoringProgress(f"{args.output}/progress", log, store)
    with recording_events(spark, figures.path):
        query = start_scoring(
            _read_log_stream(log, args, checkpoint),
            scorer,
            store,
            checkpoint,
            available_now=args.once,
            threshold=args.threshold,
            on_report=figures.record,
            interval=timedelta(seconds=args.interval),
        )
        run_until_stopped(query)


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the rejects whose time can be repaired into the results. Stop scoring first."""
    report = replay_rejects(_store(spark, args, args.store))
    print(f"Repaired {report.repaired} rejects; {report.still_rejected} remain")


def progress(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest batches of the score command or of a live job, also while it runs."""
    path = f"{args.output}/progress"
    _show(
        read_progress(spark, path).orderBy("batch_no", ascending=False).drop("query_id")
    )
    _show(
        read_events(spark, path).orderBy("started_at", ascending=False).drop("query_id")
    )


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the records that the results miss, and drop doubled results. Stop scoring first.

    Repeat --before and --authors of any erasure, or its rows count as missing.
    """
    records = open_log(spark, args.log).read(args.first_day, args.last_day)
    store = _store(spark, args, args.store)
    scorer = _build_scorer(spark, args)
    report = reconcile_results(records, store, scorer, *_parse_erasure_args(args))
    print(
        ", ".join(
            f"{count} {finding}" for finding, count in sorted(report.counts.items())
        )
    )


def rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the results that are stored as errors again. Stop scoring first."""
    rollup = DailyRollup(spark, args.rollup) if args.rollup else None
    results = ResultStore(spark, args.store).results
    retry = ErrorRetry(results, rollup, f"{args.store}/corrections", key="seq")
    report = retry.run(_build_scorer(spark, args))
    print(f"Recovered {report.recovered} results; {report.still_failing} still fail")


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a range of arrival days into a table that has one current result per message id."""
    records = open_log(spark, args.log).read(args.first_day, args.last_day)
    CurrentResults(spark, args.output, args.buckets).merge(
        records, _build_scorer(spark, args), args.load
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a range of arrival days in batch, replacing those days of the output."""
    days = DailyResults(spark, args.output).rebuild(
        open_log(spark, args.log).read(args.first_day, args.last_day),
        _build_scorer(spark, args),
        args.first_day,
        args.last_day,
        args.threshold,
    )
    print(f"Rebuilt {len(days)} days")


def run_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest both feeds, score them, and show the tone of each platform."""
    topics = ingest.create_topic_table(spark, args.topics)
    scorer = _build_scorer(spark, args)
    report = run_end_to_end(
        spark,
        args.posts,
        args.pages,
        topics,
        scorer,
        args.output,
        args.load,
        args.format,
    )
    for path, reason in report.damaged_files.items():
        print(f"Still owed: {path}: {reason}")
    _show(sentiment_by_source(report.store.documents()).orderBy("source", "sentiment"))


def live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one of the live tables current, until stopped."""

    def follow(option: str, schema: str) -> DataFrame:
        options = {
            **get_batch_limit_options(spark),
            **_parse_key_values(args.source_option),
        }
        return files.stream_files(
            spark, _require_option(args, option), schema, **options
        )

    def follow_log() -> DataFrame:
        log = open_log(spark, _require_option(args, "log"))
        return deduplicate_publications(
            _read_log_stream(log, args, checkpoint)
        ).withColumn("turn", log.turn())

    path = f"{args.output}/table"
    checkpoint = f"{args.output}/checkpoint"
    forgetting = _expiry_option(args)
    grouping = _grouping_option(args)
    if args.job in _LOG_JOBS:
        job = _LOG_JOBS[args.job](
            spark, path, _build_scorer(spark, args), **forgetting, **grouping
        )
        streams = [follow_log()]
    elif args.job == "sessions" and forgetting:
        job = ClosedSessions(spark, path, **forgetting)
        streams = [follow("results", schemas.LOGGED_RESULT)]
    elif args.job in _RESULT_JOBS:
        job = _RESULT_JOBS[args.job](spark, path, **grouping)
        streams = [follow("results", schemas.RESULT)]
    elif args.job == "cloud":
        stop_words = spark.read.parquet(_require_option(args, "stop_words"))
        job = DailyWordCloud(spark, path, stop_words, **forgetting)
        streams = [follow_log()]
    elif args.job == "posts":
        job = CurrentPosts(spark, path, _build_scorer(spark, args), **forgetting)
        streams = [follow("posts", schemas.POST)]
    else:
        job = SharedLinks(spark, path, _build_scorer(spark, args), **forgetting)
        streams = [follow("posts", schemas.POST), follow("pages", schemas.TWEET_PAGE)]
    with recording_events(spark, f"{args.output}/progress"):
        run_until_stopped(
            job.start(*streams, checkpoint=checkpoint, available_now=args.once)
        )
    _show(job.read())


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute and store the dashboard's panels."""
    stop_words = spark.read.parquet(args.stop_words)
    panels = refresh_dashboard(
        read_current_rows(spark, args.results), stop_words, args.output
    )
    _show(panels.orderBy("panel", panels.docs.desc()))


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send a range of arrival days of the stored results to a search index."""
    results = filter_by_arrival_date(
        read_current_rows(spark, args.results), args.first_day, args.last_day
    )
    statuses = export_results(
        results, _build_index_target(spark, args), args.output, args.load
    )
    _show(statuses.read_load(args.load).groupBy("status").count())


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite results, or a table of upserts, into few files, and list the folders this frees."""
    if keyed := open_keyed_table(spark, args.results):
        table = keyed.versions
        keyed.compact()
    else:
        table = ResultTable(spark, args.results)
        compact_by_week(table)
    print("\n".join(table.superseded()))


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite results and their word index without old rows and given authors' messages."""
    index = TermIndex(spark, args.word_index) if args.word_index else None
    report = erase_results(
        ResultTable(spark, args.results), index, *_parse_erasure_args(args), key="seq"
    )
    print(
        f"Erased {report.erased} rows and kept {report.kept}. Remove these folders to finish:"
    )
    print("\n".join(report.left_over))


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a scorer on rated messages. Use it with --trained OUTPUT/model."""
    train_on_ratings(
        spark.read.schema(schemas.RATED_MESSAGE).parquet(args.examples), args.output
    )


def peek(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first records of the message log."""
    first = open_log(spark, args.log).peek()
    _show(first.withColumn("value", first.value.cast("string")))


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the current rows of any stored table."""
    _show(read_current_rows(spark, args.table))


def index_words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the current rows of a result table that it still lacks to a word index."""
    TermIndex(spark, args.word_index).catch_up(
        ResultTable(spark, args.results), key="seq"
    )


def search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show results that contain any, or all, of a query's words, from a word index if given."""
    terms = {field: [value] for field, value in _parse_key_values(args.where).items()}
    forgiving = args.fuzzy or args.edits is not None
    if args.phrase and forgiving:
        raise SystemExit("A phrase is matched exactly; leave out --fuzzy and --edits")
    if args.word_index and not args.phrase:
        index = TermIndex(spark, args.word_index)
        find = (
            partial(index.fuzzy_search, max_edits=args.edits)
            if forgiving
            else index.search
        )
        _show(find(args.query, args.mode, terms=terms))
        return
    results = filter_results(
        read_current_rows(spark, _require_option(args, "results")), terms
    )
    if args.phrase:
        _show(match_phrase(results, args.query, by_script=True))
    elif forgiving:
        _show(match_fuzzy(results, args.query, args.mode, args.edits))
    else:
        _show(match_text(results, args.query, args.mode))


def lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show all results of some message ids or authors, without reading the whole table."""
    _show(ResultTable(spark, args.results).lookup(args.field, *args.values))


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made plan on a data folder, and show or write its result."""
    result = all_plans()[args.plan](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _ingest(
    spark: SparkSession, args: argparse.Namespace, feed: Feed, path: str
) -> None:
    log = open_log(spark, args.log)
    if args.format == "json":
        run_ingest(feed, feed.read(spark, path, args.format), log, args.load)
    else:
        ingest_files(spark, feed, path, log, args.load)


def _parse_erasure_args(args: argparse.Namespace) -> tuple[datetime | None, list[str]]:
    return args.before and datetime.combine(args.before, time(), UTC), args.authors


def _read_log_stream(
    log: MessageLog, args: argparse.Namespace, checkpoint: str
) -> DataFrame:
    return log.stream(
        checkpoint,
        args.start,
        **{**log.batch_limit(), **_parse_key_values(args.source_option)},
    )


def _store(spark: SparkSession, args: argparse.Namespace, path: str) -> ResultStore:
    return ResultStore(
        spark, path, args.table, _build_index_target(spark, args) if args.to else None
    )


def _build_index_target(spark: SparkSession, args: argparse.Namespace) -> IndexTarget:
    return IndexTarget(
        connector(spark, args.to), args.index, _require_option(args, "log_name")
    )


def _build_scorer(spark: SparkSession, args: argparse.Namespace) -> Scorer:
    if args.lexicon:
        return LexiconScorer(spark.read.parquet(args.lexicon))
    if args.weights:
        return word_vector_scorer(spark.read.parquet(args.weights))
    if args.trained:
        return TrainedScorer.load(spark, args.trained)
    if args.onnx:
        return onnx_scorer(read_model_files(spark, args.onnx))
    if args.hub:
        return hub_scorer(args.hub)
    raise SystemExit(
        "Choose a scorer: --lexicon, --weights, --trained, --onnx or --hub"
    )


def _expiry_option(args: argparse.Namespace) -> dict[str, Expiry]:
    if args.forget_after is None:
        return {}
    if args.job not in _EXPIRING_JOBS:
        raise SystemExit(f"--forget-after is only for {', '.join(_EXPIRING_JOBS)}")
    return {
        "expiry": Expiry(
            timedelta(hours=args.forget_after), timedelta(hours=args.lateness)
        )
    }


def _grouping_option(args: argparse.Namespace) -> dict[str, bool]:
    if not args.grouped_state:
        return {}
    if args.job not in _GROUPING_JOBS:
        raise SystemExit(f"--grouped-state is only for {', '.join(_GROUPING_JOBS)}")
    return {"grouped_state": True}


def _require_option(args: argparse.Namespace, option: str) -> str:
    if getattr(args, option) is None:
        raise SystemExit(f"This job needs --{option.replace('_', '-')}")
    return getattr(args, option)


def _parse_key_values(settings: Sequence[str]) -> dict[str, str]:
    return dict(setting.split("=", 1) for setting in settings)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=80)


_OPTIONS = {
    "--log": {"help": "the message log: a folder, or kafka://host:port/topic"},
    "--posts": {"help": "polled forum posts"},
    "--pages": {"help": "polled tweet search responses"},
    "--lines": {"help": "a folder of JSON-line files"},
    "--results": {"help": "a table of results"},
    "--examples": {"help": "a table of rated messages"},
    "--stop-words": {"help": "a table of words that keyword counts leave out"},
    "--data": {"help": "a folder of input tables"},
    "--state": {"help": "where scheduled runs remember what they have done"},
    "--output": {"help": "the folder to write to"},
    "--to": {
        "help": "the URL of an Elasticsearch cluster, or a folder that stands in for one"
    },
    "--index": {"default": "results", "help": "the name of the search index"},
    "--log-name": {
        "help": "tells this log's documents from those of others in the index"
    },
    "--table": {"help": "a name under which SQL can query the results"},
    "--store": {"help": "the output folder of the score command"},
    "--word-index": {"help": "the folder of a word index"},
    "--where": {"default": [], "action": "append", "metavar": "FIELD=VALUE"},
    "--interval": {
        "default": 0,
        "type": float,
        "help": "the least seconds between batches",
    },
    "--format": {
        "default": "parquet",
        "choices": ["parquet", "json"],
        "help": "of the polls",
    },
    "--communities": {"default": ingest.COMMUNITIES, "nargs": "+"},
    "--topics": {"default": ingest.TOPICS, "nargs": "+"},
    "--limit": {
        "default": ingest.PER_POLL_LIMIT,
        "type": int,
        "help": "per poll and listing",
    },
    "--load": {
        "default": None,
        "help": "a name for this run; a retry under it repeats nothing",
    },
    "--start": {
        "default": "latest",
        "choices": ["latest", "earliest"],
        "help": "on a first run",
    },
    "--once": {"default": False, "action": "store_true", "help": "stop when caught up"},
    "--source-option": {"default": [], "action": "append", "metavar": "KEY=VALUE"},
    "--forget-after": {
        "type": float,
        "metavar": "HOURS",
        "help": "bounds a live job's state",
    },
    "--grouped-state": {
        "default": False,
        "action": "store_true",
        "help": "for large batches",
    },
    "--lateness": {
        "default": 1,
        "type": float,
        "metavar": "HOURS",
        "help": "of input, at most",
    },
    "--threshold": {"default": CONFIDENCE_THRESHOLD, "type": float},
    "--first-day": {"default": None, "type": date.fromisoformat},
    "--last-day": {"default": None, "type": date.fromisoformat},
    "--before": {
        "default": None,
        "type": date.fromisoformat,
        "help": "the first day to keep",
    },
    "--authors": {"default": [], "nargs": "+"},
    "--mode": {"default": "any", "choices": ["any", "all"]},
    "--fuzzy": {
        "default": False,
        "action": "store_true",
        "help": "forgive typing errors",
    },
    "--edits": {
        "type": int,
        "help": "errors forgiven per word; by default 0 to 2 by its length",
    },
    "--phrase": {
        "default": False,
        "action": "store_true",
        "help": "in order, in any script",
    },
    "--rollup": {"help": "a daily rollup of the results, to correct with them"},
    "--buckets": {
        "type": int,
        "help": "of a new table; about one per gigabyte that it will hold",
    },
    "--conf": {
        "default": [],
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "for Spark",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tonewatch", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        run, options: str, optional: str = "", scores: bool = False
    ) -> argparse.ArgumentParser:
        """An option in ``options`` is required unless it has a default."""
        purpose = inspect.getdoc(run)
        command = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=purpose.splitlines()[0],
            description=purpose,
        )
        for name in options.split():
            command.add_argument(
                name, required="default" not in _OPTIONS[name], **_OPTIONS[name]
            )
        for name in (*optional.split(), "--conf"):
            command.add_argument(name, **_OPTIONS[name])
        if scores:
            _add_scorer_options(command)
        command.set_defaults(run=run, load=uuid.uuid4().hex)
        return command

    following = "--start --once --source-option"
    days = "--first-day --last-day"
    publishing = "--log --limit --format --load"
    add(ingest_forum, f"--posts --communities {publishing}")
    add(ingest_tweets, f"--pages --topics {publishing}")
    add(ingest_new, f"--posts --pages --state --communities --topics {publishing}")
    add(load_landed, "--lines --output --load").add_argument(
        "feed", choices=["posts", "tweets"]
    )
    outlets = "--table --to --index --log-name"
    add(
        score,
        f"--log --output {following} --interval --threshold",
        outlets,
        scores=True,
    )
    add(replay, "--store", outlets)
    add(progress, "--output")
    add(reconcile, f"--log --store {days} --before --authors", outlets, scores=True)
    add(rescore, "--store", "--rollup", scores=True)
    add(upsert, f"--log --output {days} --load", "--buckets", scores=True)
    add(backfill, f"--log --output {days} --threshold", scores=True)
    add(run_all, "--posts --pages --output --topics --format --load", scores=True)
    feeds = "--log --results --posts --pages --stop-words"
    state = "--forget-after --grouped-state"
    add(
        live, f"--output {following} --lateness", f"{feeds} {state}", scores=True
    ).add_argument(
        "job", choices=[*_LOG_JOBS, *_RESULT_JOBS, "cloud", "posts", "links"]
    )
    add(dashboard, "--results --stop-words --output")
    add(export, f"--results --to --index --log-name --output {days} --load")
    add(compact, "--results")
    add(erase, "--results --before --authors", "--word-index")
    add(train, "--examples --output")
    add(peek, "--log")
    add(show, "").add_argument("table")
    add(index_words, "--results --word-index")
    searching = add(
        search, "--mode --where --fuzzy --phrase", "--results --word-index --edits"
    )
    searching.add_argument("query")
    looking_up = add(lookup, "--results")
    looking_up.add_argument("field", choices=LOOKUP_FIELDS)
    looking_up.add_argument("values", nargs="+")
    add(report, "--data", "--output").add_argument("plan", choices=all_plans())
    return parser


def _add_scorer_options(command: argparse.ArgumentParser) -> None:
    choice = command.add_argument_group("scorer").add_mutually_exclusive_group()
    choice.add_argument("--lexicon", help="a table of terms and weights")
    choice.add_argument("--weights", help="a table of word-vector weights")
    choice.add_argument("--trained", help="the folder of a model that was trained here")
    choice.add_argument("--onnx", help="the folder of an exported transformer")
    choice.add_argument("--hub", help=f"a transformer by name, such as {DEFAULT_MODEL}")
