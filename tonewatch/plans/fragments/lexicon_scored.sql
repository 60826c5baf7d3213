$window_words,
$lexicon_verdicts
