from threadlens.llm.quotations import linked_conversations


def test_nested_and_partial_quotes_are_linked_in_order(spark):
    # A made-up mail thread; message 3 is answered although message 2 is missing from it.
    rows = [
        (1, 10, "ann", "Shall we meet?\n\nI can do Monday."),
        (4, 40, "cas", "Fine with me.\nOn Monday ann wrote:\n>  shall we   MEET?\n>\n> I can do Monday.\nSee you."),
        (5, 50, "dee", "Me too.\n> lost message\n> > Shall we meet?\n> >\n> > I can do Monday."),
        (6, 60, "ann", "Great!\n> Me too."),
        (9, 90, "eve", "New topic"), (8, 80, None, None), (None, 1, "x", "y"), (9, 90, "eve", "New topic"),
    ]
    got = linked_conversations(spark.createDataFrame(rows, "message_id long, sent long, author string, body string"))
    assert {tuple(r) for r in got.collect()} == {
        (1, 0, 1, None, "ann", "Shall we meet?\n\nI can do Monday."), (1, 1, 4, 1, "cas", "Fine with me.\nSee you."),
        (1, 2, 5, 1, "dee", "Me too."), (1, 3, 6, 5, "ann", "Great!"), (9, 0, 9, None, "eve", "New topic"), (8, 0, 8, None, None, "")}


def linked(spark, rows):
    got = linked_conversations(spark.createDataFrame(rows, "message_id long, sent long, author string, body string"))
    return {r.message_id: (r.conversation_id, r.reply_to) for r in got.collect()}


def test_a_quoted_paragraph_or_line_is_enough(spark):
    # A made-up mail thread.
    rows = [
        (1, 10, "ann", "Shall we meet?\nI can do Monday.\n\nThe report is late."),
        (2, 20, "bob", "> The report is late.\nI know."),
        (3, 30, "cas", "> I can do Monday.\nSo can I."),
        (4, 40, "dee", "> Shall we meet? I can\n> do Monday.\nNo."),
    ]
    assert linked(spark, rows) == {1: (1, None), 2: (1, 1), 3: (1, 1), 4: (1, 1)}


def test_common_replies_do_not_join_strangers(spark):
    # Made-up threads of a report, "Thanks!" and an answer to that.
    rows = []
    for i in range(0, 300, 10):
        rows += [(i, i, "ann", f"Here is report {i}."), (i + 1, i + 1, "bob", f"Thanks!\n> Here is report {i}."),
                 (i + 2, i + 2, "ann", f"Welcome {i}.\n> Thanks!\n> > Here is report {i}.")]
    rows += [(900, 900, "cas", "For what?\n> Thanks!"), (901, 901, "dee", "Late.\n> Thanks!\n> lost\n> > Here is report 50.")]
    got = linked(spark, rows)
    assert all(got[i + 1] == (i, i) and got[i + 2] == (i, i + 1) for i in range(0, 300, 10))
    assert got[900] == (900, None) and got[901] == (50, 50)


def test_the_message_with_most_of_the_quotes_is_answered(spark):
    # Made-up messages that share lines.
    rows = [(1, 1, "a", "Yes.\nTea."), (2, 2, "b", "Yes.\nCake."), (3, 3, "c", "No.\nCake."), (4, 4, "d", "> Yes.\nFine.\n> Cake.")]
    assert linked(spark, rows)[4] == (2, 2)


def test_common_lines_together_name_the_message_that_holds_them(spark):
    # Made-up messages; each line but the numbered ones stands in over 30 of them.
    rows = [(i, i, "a", f"Yes.\nTea {i}.") for i in range(30)] + [(i, i, "b", f"Cake.\nTea {i}.") for i in range(30, 60)]
    rows += [(70, 70, "c", "Yes.\nTea 70.\nCake."), (80, 80, "d", "> Yes.\nFine.\n> Cake."), (90, 90, "e", "> Yes.\nNo."),
             (91, 91, "f", "Yes.\nCake."), (92, 92, "g", "> Cake.\nGood.\n> Yes."), (93, 93, "h", "> Tea 5.\nOr this?\n> Yes.")]
    got = linked(spark, rows)
    assert got[80] == (70, 70) and got[90] == (90, None) and got[92] == (92, None) and got[93] == (5, 5)


def test_a_lead_in_without_a_quote_stays(spark):
    # Made-up messages; the last two are sent at the same time.
    rows = [(1, 10, "ann", "On his deathbed the author wrote:\nGoodbye."), (2, 20, "bob", "On Monday ann wrote:\n\n> Goodbye.\nSad."),
            (3, 30, "cas", "Rain."), (4, 30, "dee", "> Rain.\nSun.")]
    got = linked_conversations(spark.createDataFrame(rows, "message_id long, sent long, author string, body string")).collect()
    assert {(r.message_id, r.reply_to, r.text) for r in got} == {
        (1, None, "On his deathbed the author wrote:\nGoodbye."), (2, 1, "Sad."), (3, None, "Rain."), (4, None, "Sun.")}


def test_empty_table(spark):
    assert linked_conversations(spark.createDataFrame([], "message_id long, sent long, author string, body string")).count() == 0
