-- "by_lexicon": every log record, decoded, with the lexicon's verdict.
$decoded,
unscored AS (SELECT * FROM decoded),
$lexicon_scored
