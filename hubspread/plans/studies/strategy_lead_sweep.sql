-- uses: profits_at_leads
SELECT lead_days, count(*) AS days, count(*) FILTER (round(total_pnl, 2) > 0) AS winning_days,
       sum(total_pnl) AS total_pnl, min(total_pnl) AS worst_day, max(greatest(peak, 0) - cumulative_pnl) AS max_drawdown
FROM (SELECT *, max(cumulative_pnl) OVER (PARTITION BY lead_days ORDER BY delivery_date) AS peak FROM profits_at_leads)
GROUP BY lead_days
