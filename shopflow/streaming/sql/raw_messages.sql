-- Raw messages of the 'transactions' topic with all seven source columns.
SELECT * FROM topic_messages WHERE topic = 'transactions'
