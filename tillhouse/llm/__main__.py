"""Apply one corpus operator to a data folder, and write its result as Parquet."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.session import build_session

JOBS = {
    "quality": queries.quality_verdicts,
    "line-dedup": queries.texts_without_repeated_chunks,
    "near-duplicates": queries.near_duplicate_groups,
    "secrets": queries.secret_findings,
    "pseudonyms": queries.pseudonymised_texts,
    "mix": queries.source_mix,
    "token-counts": queries.token_counts,
    "token-store": queries.stored_token_checksums,
    "batches": queries.bucketed_batches,
    "neighbours": queries.nearest_embeddings,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser("tillhouse.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet or embeddings.parquet",
    )
    parser.add_argument("--out", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    JOBS[args.job](
        spark or build_session(f"tillhouse {args.job}"), args.data
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
