"""The shared folder for intermediate tables."""

import pytest

from matchday.session import local_scratch, stored


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]", "k8s://x"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        local_scratch(master)


def test_stored_rows_come_back_with_their_schema(spark):
    frame = spark.createDataFrame([(1, None), (2, "b")], "k long, v string")
    back = stored(frame, "stored-test")
    assert back.schema == frame.schema
    assert sorted(map(tuple, back.collect())) == [(1, None), (2, "b")]
    assert stored(frame.limit(0), "stored-test").count() == 0
