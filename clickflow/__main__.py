"""Run one job from the command line and write its result as parquet to a new folder.

    python -m clickflow <job> <data_dir> <output_dir>
    python -m clickflow --list
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from clickflow.plans.catalog import job, names


def main(argv: list[str]) -> int:
    if len(argv) == 1 and argv[0] == "--list":
        print("\n".join(names()))
        return 0
    if len(argv) != 3:
        print(__doc__)
        return 2
    name, data_dir, output = argv
    spark = SparkSession.builder.appName(f"clickflow {name}").getOrCreate()
    job(name)(spark, data_dir).write.parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
