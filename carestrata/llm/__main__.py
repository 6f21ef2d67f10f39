"""Run one of the text jobs over a data folder and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect

from carestrata.llm import jobs
from carestrata.session import build_session


def main() -> None:
    functions = dict(inspect.getmembers(jobs, inspect.isfunction))
    job_names = [
        name
        for name, job in functions.items()
        if job.__module__ == jobs.__name__ and _accepts_data_dir(job)
    ]
    parser = argparse.ArgumentParser(prog="carestrata.llm", description=__doc__)
    parser.add_argument("job", choices=job_names)
    parser.add_argument("--data", required=True, help="a folder of Parquet tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master; by default that of the environment"
    )
    args = parser.parse_args()
    functions[args.job](build_session(args.master), args.data).write.parquet(
        args.output
    )


def _accepts_data_dir(job) -> bool:
    return "data_dir" in inspect.signature(job).parameters


if __name__ == "__main__":
    main()
