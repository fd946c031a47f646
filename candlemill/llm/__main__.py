"""``python -m candlemill.llm QUERY --data DATA --out OUT`` writes a corpus query's result as Parquet."""

import argparse

from candlemill.llm import queries
from candlemill.session import build_session

parser = argparse.ArgumentParser(
    prog="candlemill.llm", description="Run a corpus query over a data folder."
)
parser.add_argument("query", choices=[query.__name__ for query in queries.ALL])
parser.add_argument("--data", required=True, help="the folder with the input tables")
parser.add_argument("--out", required=True, help="a new folder for the result")
parser.add_argument("--master", help="the Spark master, unless spark-submit sets it")

if __name__ == "__main__":
    args = parser.parse_args()
    with build_session(args.master) as spark:
        getattr(queries, args.query)(spark, args.data).write.parquet(args.out)
