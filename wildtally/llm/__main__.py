"""Command-line entry point. Run ``python -m wildtally.llm --help`` for usage."""

import argparse
import inspect
from collections.abc import Sequence

from wildtally.llm import queries
from wildtally.llm.revisits import resolve_revisits
from wildtally.llm.warc import read_warc
from wildtally.session import build_session

JOBS = {
    name.removeprefix("run_"): job
    for name, job in vars(queries).items()
    if name.startswith("run_")
}
JOBS["revisits"] = lambda spark, input_dir: resolve_revisits(
    read_warc(spark, input_dir)
)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="wildtally.llm", description="Prepare text for training language models."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--input",
        required=True,
        help="a data folder; for revisits, a folder of WARC files",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder to write into; nothing is overwritten",
    )
    args = parser.parse_args(arguments)
    job = JOBS[args.job]
    job_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    job(build_session(), args.input, **job_kwargs).write.parquet(
        f"{args.output}/results/{args.job}"
    )


if __name__ == "__main__":
    main()
