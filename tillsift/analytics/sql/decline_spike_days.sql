SELECT * FROM daily_decline_rates
