WITH RECURSIVE listed AS (
    SELECT card_id, replace(nap, '.', '') AS dotless FROM (${listed_naps}) WHERE dotless <> ''
), links AS (
    SELECT DISTINCT a.card_id, b.card_id AS other FROM listed a JOIN listed b USING (dotless)
), reach AS (
    SELECT card_id, card_id AS member FROM (${latest_descriptions})
    UNION
    SELECT r.card_id, l.other FROM reach r JOIN links l ON l.card_id = r.member
)
SELECT card_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY card_id
