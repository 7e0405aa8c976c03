"""What single stages of the corpus pipeline keep, on small made-up rows."""

import corpus_pipeline


def test_short_benchmark_items_do_not_reject_everyday_words(spark, scratch):
    long = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "Paris"), (2, long), (3, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "we went to Paris by train"), (2, f"so {long}"), (3, "Paris!"), (4, None), (5, "")], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()} == {1, 4, 5}


def test_only_near_copies_are_dropped(spark, scratch):
    text = "one two three four five six seven eight"
    rows = [(7, text), (7, "quite another text with the same id as the first"), (3, text.upper()), (9, ""), (None, text)]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect()
    assert {tuple(r) for r in kept} == set(rows[1:]) and len(kept) == 4


def test_score_stages_keep_clean_documents_whole(spark, data_root):
    folder = f"{data_root}/sf0.1"  # the smaller tables have only some forty toxic documents to learn from
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    for stage, bad in ((corpus_pipeline.drop_toxic, lambda r: r.toxic == 1), (corpus_pipeline.drop_poor, lambda r: r.quality == 0)):
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema and kept.exceptAll(docs).isEmpty()
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        known = [(bad(row), doc_id in ids) for doc_id, row in labels.items()]
        assert sum(stays for is_bad, stays in known if not is_bad) >= 0.97 * sum(not is_bad for is_bad, _ in known)
        assert sum(stays for is_bad, stays in known if is_bad) <= 0.2 * sum(is_bad for is_bad, _ in known)


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset").collect()
    documents = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    read, filled = {}, {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == read.get(piece.doc_id, 0)
        read[piece.doc_id] = piece.start + piece.length
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert read and read.keys() <= documents and all(read[p.doc_id] == p.doc_tokens for p in pieces)
    assert max(filled.values()) <= 2048
