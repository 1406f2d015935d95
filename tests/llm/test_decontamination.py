from threadlens.llm.decontamination import benchmark_leaks, without_leaks


def made_tables(spark, pick, prose):
    items = [(i, f"{prose(pick.randrange(12, 60)).capitalize()}? {prose(pick.randrange(2, 9)).capitalize()}.") for i in range(150)]
    texts, want = [None, "", "\n"], set()
    for i in range(200):
        words = prose(pick.randrange(1, 400)).split()
        if i % 4 == 0:
            item, text = pick.choice(items)
            text = text.upper() if i % 8 == 0 else text
            words.insert(pick.randrange(len(words) + 1), text)
            want.add((len(texts), item))
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    return docs, spark.createDataFrame([*items, (900, None), (901, "")], "item_id long, text string"), want


def test_planted_items_are_found_and_nothing_else(spark, pick, prose):
    docs, items, want = made_tables(spark, pick, prose)
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()} == want
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(203)) - {d for d, _ in want}


def test_question_without_its_answer_is_no_leak(spark, prose):
    question, answer = prose(20), prose(12)
    items = spark.createDataFrame([(1, f"{question}? {answer}.")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{prose(30)} {question} {prose(30)}"), (2, f"{question}: {answer}")], "doc_id long, text string")
    assert [r.doc_id for r in benchmark_leaks(docs, items).collect()] == [2]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g.")], "item_id long, text string")
    assert benchmark_leaks(none, items).count() == 0
    assert without_leaks(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 1
