"""Command line: ``python -m skein JOB --input TABLES_DIR --output OUT_DIR``.

Jobs: pagerank, incidents, keyed, recommend, tune, trending; and ``import``,
which writes the tables that they read from the original files.  The session
comes from ``spark-submit`` (or a local one when run directly); set
``spark.checkpoint.dir`` to a shared folder on a cluster.  A job never
replaces earlier output: it fails if its folder already holds some.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def import_files(spark: SparkSession, args: argparse.Namespace) -> None:
    from skein.plans import raw_files

    if args.links:
        raw_files.import_links(spark, args.links, args.output)
    if args.ngrams:
        raw_files.import_ngrams(spark, args.ngrams, args.output)
    if args.incidents:
        raw_files.import_incidents(spark, args.incidents, args.output)
    if args.ratings:
        raw_files.import_ratings(spark, args.ratings, args.output, args.movies, args.ratings_header)


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="skein")
    ap.add_argument("job", choices=["import", "pagerank", "incidents", "keyed", "recommend", "tune", "trending"])
    ap.add_argument("--input", help="folder holding the <table>.parquet inputs (all jobs but import)")
    ap.add_argument("--output", required=True, help="folder for the job's outputs")
    ap.add_argument("--partitions", type=int, default=None, help="PageRank link partitions")
    ap.add_argument("--follow", action="store_true", help="trending: keep the stream running")
    files = ap.add_argument_group("import", "original files, folders or patterns")
    files.add_argument("--links", nargs="+", help="tab-separated link files")
    files.add_argument("--ngrams", nargs="+", help="tab-separated 1-gram files")
    files.add_argument("--incidents", nargs="+", help="yearly incident CSV files")
    files.add_argument("--ratings", nargs="+", help="user,movie,rating,timestamp files")
    files.add_argument("--ratings-header", action="store_true", help="the rating files begin with a header line")
    files.add_argument("--movies", nargs="+", help="movieId,title,genres files with a header line; needs --ratings")
    args = ap.parse_args(argv)
    if args.job == "import":
        if not (args.links or args.ngrams or args.incidents or args.ratings):
            ap.error("import needs --links, --ngrams, --incidents or --ratings")
        if args.movies and not args.ratings:
            ap.error("--movies needs --ratings")
    elif not args.input:
        ap.error("--input is required")

    spark = SparkSession.builder.appName(f"skein-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.job == "import":
        import_files(spark, args)
    elif args.job == "pagerank":
        from skein.plans.linkgraph import pagerank_top100

        pagerank_top100(spark, args.input, args.partitions, args.output)
    elif args.job == "incidents":
        from skein.plans.incidents import run_incident_report

        run_incident_report(spark, args.input, args.output)
    elif args.job == "keyed":
        from skein.plans.keyed_table import keyed_table_session

        keyed_table_session(spark, args.input, args.output)
    elif args.job == "recommend":
        from skein.plans.ratings import run_recommendations

        run_recommendations(spark, args.input, args.output)
    elif args.job == "tune":
        from skein.plans.ratings import als_predict_training

        als_predict_training(spark, args.input, args.output)
    else:
        from skein.sources.tables import table_path
        from skein.streaming.posts import start_trending_stream

        q = start_trending_stream(spark, table_path(args.input, "posts"), args.output, f"{args.output}/_checkpoint",
                                  available_now=not args.follow)
        q.awaitTermination()


if __name__ == "__main__":
    main()
