-- uses: contract_missing_trade_days
SELECT day FROM contract_missing_trade_days WHERE contract = 'END' AND NOT is_weekend
