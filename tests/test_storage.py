from quarry.storage import arrow_uri


def test_spark_paths_have_arrow_uris():
    assert arrow_uri("s3a://bucket/folder") == "s3://bucket/folder" and arrow_uri("hdfs://host:8020/x") == "hdfs://host:8020/x"
    assert arrow_uri("file:/tmp/x") == arrow_uri("file:///tmp/x") == "file:///tmp/x" and arrow_uri("/tmp/a:b") == "/tmp/a:b"
