"""The upload loader on hand-made files covering each refusal reason."""

from __future__ import annotations

from lexitrace.jobs.common import source

HEADER = "p_recall,timestamp,delta,user_id,learning_language,ui_language,lexeme_id,lexeme_string,history_seen,history_correct,session_seen,session_correct"
REORDERED = "user_id,lexeme_id,lexeme_string,learning_language,ui_language,timestamp,delta,p_recall,history_seen,history_correct,session_seen,session_correct"
SHORT = "p_recall,timestamp,delta,user_id,learning_language,ui_language,lexeme_id,history_seen,history_correct,session_seen,session_correct"

# Made-up upload lines; learners and words are invented for the test.
LINES = [
    (1, "a.csv", 1, HEADER),
    (1, "a.csv", 2, '0.5,100,10,u:1,de,en,x1,"ab,c/ab<n>",3,2,2,1'),
    (1, "a.csv", 3, '0.5,100,10,u:1,de,en,x1,"say ""hi""/hi<ij>",3,2,2,1'),
    (1, "a.csv", 4, "0.5,100,10,u:1,de,en,x1,,3,2,2,1"),
    (1, "a.csv", 5, "   "),
    (1, "a.csv", 6, "0.5,100,10,u:1,de,en,x1,s/s<n>,3,2,2"),
    (1, "a.csv", 7, "0.5,100,n/a,u:1,de,en,x1,s/s<n>,3,2,2,1"),
    (1, "a.csv", 8, "0.5,100, 7 ,u:1,de,en,x1,s/s<n>,3,2,2,1"),
    (1, "a.csv", 9, ".5,100,-7,u:1, de,en,x1,s/s<n>,3,2,2,1"),
    (1, "b.csv", 1, REORDERED),
    (1, "b.csv", 2, "u:2,x2,w/w<vblex><inf>,fr,en,200,20,1.0,5,5,1,1"),
    (1, "b.csv", 3, "u:2,x2,w/w<vblex><inf>,fr,en,200,20,1.0,5,5,1,1"),
    (1, "c.csv", 1, SHORT),
    (1, "c.csv", 2, "0.5,100,10,u:3,de,en,x3,3,2,2,1"),
]


def test_csv_log_reader_binds_columns_by_header(spark, scratch):
    import gzip
    import os
    import tempfile

    from lexitrace.sources.tables import PRACTICE_LOG_COLUMNS, read_log_csv

    folder = tempfile.mkdtemp(prefix="csvlog-", dir=scratch)
    # Made-up practice rows, written with the columns in another order and gzipped.
    with gzip.open(os.path.join(folder, "part-1.csv.gz"), "wt", encoding="utf-8") as f:
        f.write(REORDERED + "\n")
        f.write('u:9,x9,"a,b/a<n>",de,en,300,30,0.5,4,3,2,1\n')
        f.write("u:8,x8,,fr,en,301,,1.0,1,1,1,1\n")
    log = read_log_csv(spark, folder)
    assert log.columns == PRACTICE_LOG_COLUMNS
    rows = {r.user_id: r for r in log.collect()}
    assert rows["u:9"].lexeme_string == "a,b/a<n>" and rows["u:9"].timestamp == 300 and rows["u:9"].p_recall == 0.5
    assert rows["u:8"].delta is None and rows["u:8"].lexeme_string is None
