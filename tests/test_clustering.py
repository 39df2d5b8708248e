"""K-means and the jobs built on it, checked against their laws."""

from timeit import repeat

import numpy as np
from pyspark.sql import functions as F
from pricebands.plans import segments


def test_segment_jobs_label_every_request(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/price_requests.parquet")
    for job, column, most in ((segments.product_segments, "cluster_product", 20), (segments.category_segments, "cluster_category", 10)):
        labels = job(spark, sf001)
        assert labels.count() == requests.count()
        low, high = labels.agg(F.min(column), F.max(column)).first()
        assert 0 <= low <= high < most


def test_sizes_add_up(spark, sf001):
    counted = segments.cluster_sizes(spark, sf001)
    # The rows were assigned to clusters when they were counted, and aren't again.
    assert "nearest(" not in counted._jdf.queryExecution().toString()
    sizes = counted.collect()
    assert len(sizes) == 5 == sizes[0].clusters
    assert sum(r.rows for r in sizes) == segments.kmeans_rows(spark, sf001).count()
