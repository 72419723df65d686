"""Test overriding input tables with custom sources."""

import pytest
from pyspark.errors import AnalysisException

from rainshed import Inputs
from rainshed.streaming import messages
from tests.comparison import assert_results_equal


def test_streaming_source_can_be_overridden(spark, odd, store, tmp_path):
    messages_df = odd.inputs.read("push_messages")
    messages_df.write.orc(str(tmp_path / "orc"))
    stream_df = spark.readStream.schema(messages_df.schema).orc(str(tmp_path / "orc"))
    messages.start_intake(
        Inputs(spark, str(tmp_path)).replacing(push_messages=stream_df), store
    ).awaitTermination()
    assert_results_equal(
        messages.routed_messages(store), odd.expected("message_intake_stream")
    )


def test_input_override_enforces_declared_schema(spark, odd):
    cells_df = spark.sql(
        "SELECT 'rain' AS grid_name, 1 AS cell_id, 2.5F AS lon, 3 AS lat, true AS extra"
    )
    assert (
        odd.inputs.replacing(grid_cells=cells_df).read("grid_cells").dtypes
        == odd.inputs.read("grid_cells").dtypes
    )
    with pytest.raises(AnalysisException, match="lat"):
        odd.inputs.replacing(grid_cells=cells_df.drop("lat")).read("grid_cells")
    with pytest.raises(ValueError, match="cells"):
        odd.inputs.replacing(cells=cells_df)
