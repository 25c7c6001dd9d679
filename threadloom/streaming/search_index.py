"""Incrementally update the inverted index from a stream of comments."""

from pyspark.sql import DataFrame, SparkSession

from threadloom.jobs.search_index import ATTRIBUTES, SearchIndex
from threadloom.streaming.job import StreamingJob


class IndexUpdate(StreamingJob):
    """Adds each micro-batch to the search index under ``index``, which can be queried while the job runs.

    A more recently fetched version of a comment replaces all its existing postings. Stale or duplicate versions are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.index = SearchIndex(spark, f"{path}/index")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*ATTRIBUTES, "body")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.index.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.index.postings()
