from sparkmine.llm.membership import mark_possible


def test_marks_all_members_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id = 7, null, id) as k")
    marked = mark_possible(rows, rows.where("id % 10 = 7").select("k"), "k")
    assert marked.columns == ["id", "k", "possible"] and marked.count() == 20_000
    assert marked.where("id % 10 = 7 and not possible").count() == 0
    assert marked.where("id % 10 <> 7 and possible").count() < 20
    assert mark_possible(rows, rows.limit(0), "k").where("possible").count() == 0
