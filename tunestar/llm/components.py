"""Connected components of links between documents or vectors."""

from pyspark.sql import DataFrame

from tunestar.llm.common import stored
from tunestar.operators import components as general


def components(links: DataFrame) -> DataFrame:
    """(node, component) as in the general operator, with the links stored as Parquet after each turn."""
    return general.components(links, keep=lambda df: stored(df, "links"))
