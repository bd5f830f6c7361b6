-- uses: daily_spend_alerts
FROM daily_spend_alerts
