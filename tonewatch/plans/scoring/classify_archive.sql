WITH unscored AS (SELECT doc_no, text FROM scored_archive),
$model_scored
SELECT doc_no, label, model_score AS score, sentiment, confidence FROM by_model
