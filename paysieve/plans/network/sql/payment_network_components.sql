-- uses: input_tables, clean_rows
WITH RECURSIVE links AS (
    SELECT sender_user_id AS here, receiver_user_id AS there FROM transfers
    UNION SELECT receiver_user_id, sender_user_id FROM transfers
),
smallest(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT here, here FROM links
    UNION ALL
    SELECT there, min(offer.component_id)
    FROM smallest offer JOIN links ON here = offer.user_id JOIN recurring.smallest held ON held.user_id = there
    WHERE offer.component_id < held.component_id
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM smallest
