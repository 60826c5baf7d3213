$window_words,
$model_verdicts
