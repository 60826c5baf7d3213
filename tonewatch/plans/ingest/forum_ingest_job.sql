WITH $forum_messages
SELECT * FROM forum_messages
