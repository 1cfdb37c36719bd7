-- uses: prompt_month_quotes
SELECT * FROM prompt_month_quotes WHERE contract = 'XPR'
