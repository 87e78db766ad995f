"""DuckDB reference SQL for the evaluation queries."""

from faultsift.queries.desk_sql import CALLS, scoring_sql, scored_calls_sql

_CLASSIFIER_COMPARISON = f"""{scored_calls_sql()}, {scoring_sql("word2vec")},
    compared AS (
        SELECT a.label, a.predicted_label = a.label AS tfidf,
               b.predicted_label = a.label AS word2vec,
               a.predicted_label = b.predicted_label AS agree
        FROM tfidf_scored a JOIN word2vec_scored b USING (doc))"""

EVALUATE_ACCURACY = f"""{_CLASSIFIER_COMPARISON}
    SELECT model, count(*) AS n_rows, count(*) FILTER (correct) AS n_correct,
           n_correct / n_rows AS accuracy
    FROM (SELECT unnest(['tfidf', 'word2vec']) AS model, unnest([tfidf, word2vec]) AS correct
          FROM compared)
    GROUP BY model"""

COMPARE_SAVED_CLASSIFIERS = f"""{_CLASSIFIER_COMPARISON}
    SELECT label, count(*) FILTER (tfidf AND word2vec) AS both_right,
           count(*) FILTER (tfidf AND NOT word2vec) AS only_tfidf,
           count(*) FILTER (word2vec AND NOT tfidf) AS only_word2vec,
           count(*) FILTER (NOT tfidf AND NOT word2vec) AS both_wrong,
           count(*) FILTER (agree) AS n_agree
    FROM compared GROUP BY label"""

CONFUSION_MATRIX = f"""{scored_calls_sql()}
    SELECT label, predicted_label, count(*) AS n_rows,
           n_rows / sum(n_rows) OVER (PARTITION BY label) AS label_share
    FROM tfidf_scored GROUP BY label, predicted_label"""

CLASS_METRICS = f"""{scored_calls_sql()}
    SELECT *, if(n_predicted = 0, 0, n_correct / n_predicted) AS "precision",
           if(n_true = 0, 0, n_correct / n_true) AS recall,
           if(n_true + n_predicted = 0, 0, 2 * n_correct / (n_true + n_predicted)) AS f1
    FROM (SELECT class AS label,
                 (SELECT count(*) FROM tfidf_scored s WHERE s.label = class) AS n_true,
                 (SELECT count(*) FROM tfidf_scored WHERE predicted_label = class) AS n_predicted,
                 (SELECT count(*) FROM tfidf_scored s
                  WHERE s.label = class AND predicted_label = class) AS n_correct
          FROM (SELECT class FROM tfidf_nodes UNION SELECT label FROM docs))"""

CLASS_AUC = f"""{scored_calls_sql()},
    ranked AS (
        SELECT class, label = class AS positive,
               rank() OVER (PARTITION BY class ORDER BY round(probability, 9))
               + (count(*) OVER (PARTITION BY class, round(probability, 9)) - 1) / 2 AS mid_rank
        FROM tfidf_classes JOIN docs USING (doc))
    SELECT class AS label, count(*) FILTER (positive) AS n_positive,
           count(*) FILTER (NOT positive) AS n_negative,
           (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
    FROM ranked RIGHT JOIN (SELECT DISTINCT class FROM tfidf_nodes) USING (class) GROUP BY class"""

ACCURACY_BY_ROUND = f"""{scored_calls_sql()},
    stages AS (
        SELECT doc, round_no, first(class = label ORDER BY margin DESC, class_index) AS correct,
               ln(sum(exp(margin))) - max(margin) FILTER (class = label) AS loss
        FROM (SELECT *, sum(score) OVER (PARTITION BY doc, class_index ORDER BY round_no) AS margin
              FROM tfidf_leaves)
        JOIN docs USING (doc) GROUP BY doc, round_no)
    SELECT round_no, count(*) AS n_rows, avg(correct::INT) AS accuracy, avg(loss) AS log_loss
    FROM stages GROUP BY round_no"""

CONFIDENCE_BANDS = f"""{scored_calls_sql()}
    SELECT least(floor(confidence * 10), 9)::INT AS band, count(*) AS n_rows,
           avg(confidence) AS mean_confidence, avg((label = predicted_label)::INT) AS accuracy,
           sum(n_rows) OVER upward / sum(n_rows) OVER () AS coverage,
           sum(count(*) FILTER (label = predicted_label)) OVER upward / sum(n_rows) OVER upward
               AS accepted_accuracy
    FROM tfidf_scored GROUP BY band WINDOW upward AS (ORDER BY band DESC)"""

ACCURACY_BY_PRODUCT_MONTH = f"""{scored_calls_sql()}
    SELECT product, date_trunc('month', called_at)::DATE AS month, count(*) AS n_rows,
           count(*) FILTER (label = predicted_label) AS n_correct, n_correct / n_rows AS accuracy
    FROM tfidf_scored GROUP BY product, month"""

CONFIDENT_MISTAKES = f"""{scored_calls_sql()}
    SELECT label,
           row_number() OVER (PARTITION BY label ORDER BY round(confidence, 9) DESC, call_id)::INT
               AS rank,
           call_id, text, predicted_label, confidence
    FROM tfidf_scored WHERE label <> predicted_label QUALIFY rank <= 20"""

PREDICT_TOP_LABELS = f"""{scored_calls_sql("FROM call_transcripts", "word2vec")}
    SELECT call_id,
           row_number() OVER (PARTITION BY doc ORDER BY margin DESC, class_index)::INT AS rank,
           class_index, class AS predicted_label, probability
    FROM word2vec_classes JOIN docs USING (doc) QUALIFY rank <= 3"""

FEATURE_IMPORTANCE = f"""{scored_calls_sql(CALLS)}
    SELECT class AS label, feature_index, term, count(DISTINCT (n.tree_id, n.node)) AS n_splits,
           count(doc) AS n_visits, count(*) FILTER (s.node = above) AS n_above
    FROM tfidf_nodes n JOIN model_terms ON feature = feature_index
    LEFT JOIN tfidf_steps s ON s.tree_id = n.tree_id AND s.parent = n.node
    GROUP BY ALL"""

EXPLAIN_PREDICTIONS = f"""{scored_calls_sql(CALLS)},
    credits AS (
        SELECT doc, call_id, predicted_label, here.feature AS feature_index,
               sum(here.weight * (there.score - here.score)) AS contribution
        FROM tfidf_steps s JOIN tfidf_scored USING (doc)
        JOIN tfidf_nodes here ON here.tree_id = s.tree_id AND here.node = s.parent
        JOIN tfidf_nodes there ON there.tree_id = s.tree_id AND there.node = s.node
        WHERE here.class = predicted_label GROUP BY ALL)
    SELECT call_id,
           row_number() OVER (PARTITION BY doc
                              ORDER BY round(contribution, 9) DESC, feature_index)::INT AS rank,
           predicted_label, term, occurrences IS NOT NULL AS present, contribution
    FROM credits JOIN model_terms USING (feature_index) LEFT JOIN grams USING (doc, term)
    WHERE contribution > 0 QUALIFY rank <= 3"""
