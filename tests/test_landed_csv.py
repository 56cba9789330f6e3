"""Jobs that start from landed CSV files and are run from the shell."""

import os
from collections import Counter

from tidyspark import __main__ as shell
from tidyspark.jobs import admissions, ledger, social

LEDGER = """Category,Transaction Date,Transaction Type,Num,Name,Territory,Class Full Name,Memo Description,Item Split Account,Amount,Balance
 income ,1/2/2024,invoice,007,jo  ann,west,retail,"two
lines",4100 Revenue:Fees,"(1,000.50)",N/A
income,2024-01-03,invoice,007,none,west,retail,second,4100 Revenue,5,6
,1/4/2024,invoice,8,no category,west,retail,,4100 Revenue,1,1
"""


def land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{name}.csv"), "w") as f:
        f.write(text)


def test_clean_ledger_from_csv(spark, scratch):
    land(f"{scratch}/in", "ledger_raw", LEDGER)  # made-up lines
    rows = ledger.run_clean_ledger(spark, f"{scratch}/in", f"{scratch}/all")["cleaned"].collect()
    assert Counter((r.category, str(r.transaction_date), r.num, r.memo_description, r.amount, r.balance) for r in rows) == Counter([
        ("Income", "2024-01-02", "007", "two\nlines", -1000.5, None), ("Income", "2024-01-03", "007", "second", 5.0, 6.0)])
    first = ledger.run_clean_ledger(spark, f"{scratch}/in", f"{scratch}/keyed", keyed=True)
    assert [(r.num, r.amount, r.acct_level1, r.acct_level2) for r in first["cleaned"].collect()] == [("007", -1000.5, "4100 Revenue", "Fees")]
    assert first["summary"].first().total_rows == 1


def test_social_transform_from_csv_in_the_shell(spark, scratch):
    land(f"{scratch}/in", "friend_list", "friend_id,name\n1,Ada Byron\n1,Ada Again\n2,\n")  # made-up contacts
    shell.main(["social.run_transform", f"{scratch}/in", f"{scratch}/out"])
    assert sorted(os.listdir(f"{scratch}/out")) == ["friends_summary", "friends_transformed"]
    written = spark.read.option("header", True).csv(f"{scratch}/out/friends_transformed").collect()
    assert {r.friend_id: r.name or "" for r in written} == {"1": "Ada Byron", "2": ""}  # the first row of an id stays


def test_own_posts_from_csv(spark, scratch):
    land(f"{scratch}/in", "my_posts", '''post_id,message,created_time,likes,comments,shares
1,"two
""lines""",2024-05-01T10:00:00+0000,3,,x
2,,2024-05-01T23:30:00-0100,1,1,1
3,too late,2026-05-01T10:00:00+0000,1,1,1
''')  # made-up posts
    land(f"{scratch}/in", "page_posts", "page_name,page_id,post_id,message,created_time,likes,comments,shares\n")
    out = social.run_transform(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted((r.post_id, r.engagement_score, r.has_text, str(r.date)) for r in out["my_posts_transformed"].collect()) == [
        ("1", 3.0, True, "2024-05-01"), ("2", 6.0, False, "2024-05-02")]
    assert sorted(tuple(r) for r in out["report"].collect()) == [
        ("my_posts_daily_summary", "my_posts", 3, 2), ("my_posts_transformed", "my_posts", 3, 2),
        ("page_posts_summary", "page_posts", 0, 0), ("page_posts_transformed", "page_posts", 0, 0)]
    assert {r.source for r in out["missing"].collect()} == {"page_insights", "ad_campaigns", "friends_list"}
    assert {r.step: r.rows_removed for r in out["audit"].collect()} == {"my_posts date filter": 1, "page_posts date filter": 0}
    header = spark.read.option("header", True).csv(f"{scratch}/out/page_posts_summary")
    assert header.columns[0] == "page_name" and header.count() == 0


def test_dashboard_from_csv(spark, scratch):
    columns = "name,age,gender,blood_type,medical_condition,date_of_admission,doctor,hospital,insurance_provider,billing_amount,room_number,admission_type,discharge_date,medication,test_results"
    land(f"{scratch}/in", "admissions", columns + """
Ann,40,F,A+,flu,1/2/2024,Dr X,"Saint
Mary",Acme,-10.5,7,urgent,1/4/2024,none,normal
ANN,40,f,a+,FLU,1/2/2024,dr x,"saint
mary",acme,-10.5,7,URGENT,1/4/2024,None,Normal
Bob,old,M,,"",1/9/2024,Dr X,Other,Acme,,8,urgent,1/8/2024,none,abnormal
""")  # made-up patients
    out = admissions.run_dashboard(spark, f"{scratch}/in", f"{scratch}/out")
    figures = {(r.visual, r.group1, r.group2, r.measure): r.value for r in out["figures"].collect()}
    assert figures["admissions_kpis", None, None, "total_admissions"] == 2 and figures["admissions_kpis", None, None, "avg_billing"] == 10.5
    assert figures["admissions_by_year", "2024", None, "total_admissions"] == 2
    assert figures["billing_by_condition", None, None, "avg_billing"] is None and figures["billing_by_condition", "Flu", None, "avg_billing"] == 10.5
    assert out["null_inspection"].first().asDict() == {"total_rows": 3, "null_name": 0, "null_age": 1, "null_condition": 1, "null_billing": 1}
    assert [r.name for r in out["discharge_before_admission"].collect()] == ["BOB"] and out["out_of_range"].count() == 2
