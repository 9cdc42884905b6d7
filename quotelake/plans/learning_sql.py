"""DuckDB reference SQL for the only model query with a uniquely determined result."""

from quotelake.plans.inputs_sql import closes, returns

CO_MOVING_GROUPS = f"""
WITH RECURSIVE moves AS {returns()},
tickers AS (SELECT DISTINCT ticker FROM {closes()}),
links AS (
    SELECT own.ticker, other.ticker AS partner
    FROM moves AS own JOIN moves AS other USING (trade_date) WHERE own.ticker <> other.ticker GROUP BY 1, 2
    HAVING count(*) >= 10 AND min(own.log_return) < max(own.log_return)
       AND min(other.log_return) < max(other.log_return) AND corr(own.log_return, other.log_return) >= 0.8),
reachable AS (
    SELECT ticker, ticker AS member FROM tickers
    UNION SELECT reachable.ticker, partner FROM reachable JOIN links ON links.ticker = member)
SELECT ticker, min(member) AS group_ticker, CAST(count(*) AS INTEGER) AS group_size,
       CAST((SELECT count(*) FROM links WHERE links.ticker = reachable.ticker) AS INTEGER) AS link_count
FROM reachable GROUP BY ticker"""
