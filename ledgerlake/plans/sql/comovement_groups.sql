WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol, peer_symbol]) AS member, unnest([peer_symbol, symbol]) AS other
    FROM correlated_peers WHERE correlation >= 0.5
), reached AS (
    SELECT symbol, symbol AS member FROM company_directory
    UNION
    SELECT symbol, other FROM reached JOIN links USING (member)
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
