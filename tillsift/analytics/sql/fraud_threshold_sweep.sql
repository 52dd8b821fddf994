SELECT cutoff::INTEGER AS cutoff_pct,
       count(*) FILTER (fraude AND score >= cutoff / 100) AS fraud_blocked,
       count(*) FILTER (fraude AND score < cutoff / 100) AS fraud_passed,
       count(*) FILTER (NOT fraude AND score >= cutoff / 100) AS legit_blocked,
       count(*) FILTER (NOT fraude AND score < cutoff / 100) AS legit_passed,
       fraud_blocked / nullif(fraud_blocked + legit_blocked, 0) AS block_precision,
       fraud_blocked / nullif(fraud_blocked + fraud_passed, 0) AS fraud_recall
FROM range(101) AS cutoffs(cutoff) LEFT JOIN payments ON score BETWEEN 0 AND 1
GROUP BY cutoff
