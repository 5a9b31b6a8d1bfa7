"""DuckDB SQL equivalents of the submission evaluation jobs."""

_GRADING_CTES = """
latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY submission_id, row_id ORDER BY entry_id DESC) = 1),
pairs AS (
    SELECT submission_id, shell_type, guess FROM latest JOIN shells USING (row_id)
    WHERE shell_type IS NOT NULL AND guess IS NOT NULL),
classes AS (SELECT DISTINCT submission_id, unnest([shell_type, guess]) AS class FROM pairs),
counts AS (
    SELECT submission_id, class, count(*) FILTER (shell_type = class) AS support,
           count(*) FILTER (guess = class) AS guessed, count(*) FILTER (guess = class AND shell_type = class) AS correct
    FROM classes JOIN pairs USING (submission_id) GROUP BY ALL),
scores AS (
    SELECT *, coalesce(correct / nullif(guessed, 0), 0) AS precision_score,
           coalesce(correct / nullif(support, 0), 0) AS recall_score, 2 * correct / (support + guessed) AS f1_score
    FROM counts)"""

CONFUSION_CELLS = f"""
WITH {_GRADING_CTES}
SELECT a.submission_id, a.class AS true_type, b.class AS guessed_type, count(guess) AS n_rows
FROM classes a JOIN classes b USING (submission_id)
LEFT JOIN pairs ON pairs.submission_id = a.submission_id AND shell_type = a.class AND guess = b.class
GROUP BY ALL"""

CLASS_REPORTS = f"""
WITH {_GRADING_CTES}
SELECT submission_id, class::VARCHAR AS report_line, precision_score, recall_score, f1_score, support FROM scores
UNION ALL
SELECT submission_id, 'macro', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM scores GROUP BY submission_id
UNION ALL
SELECT submission_id, 'weighted', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM scores GROUP BY submission_id"""

LEADERBOARD = f"""
WITH {_GRADING_CTES},
totals AS (
    SELECT submission_id, sum(support)::BIGINT AS n_pairs, sum(correct) / sum(support) AS accuracy,
           avg(f1_score) AS macro_f1, avg(recall_score) FILTER (support > 0) AS balanced_accuracy
    FROM scores GROUP BY submission_id)
SELECT *, row_number() OVER (ORDER BY round(accuracy, 9) DESC, submission_id) AS place FROM totals"""
