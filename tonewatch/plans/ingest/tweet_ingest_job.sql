WITH $tweet_messages
SELECT * FROM tweet_messages
