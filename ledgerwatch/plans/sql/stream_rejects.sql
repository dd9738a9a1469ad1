-- uses: checked_messages
SELECT message_id, received_at, payload, reason FROM checked_messages WHERE reason IS NOT NULL
