"""Run one corpus job: `python -m mirrorlog.llm quality_scores /data/corpus --output /data/scores`."""

import argparse
from collections.abc import Sequence

from mirrorlog.llm.jobs import JOBS
from mirrorlog.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="mirrorlog.llm",
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )
    args = parser.parse_args(argv)
    result_df = JOBS[args.job](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
