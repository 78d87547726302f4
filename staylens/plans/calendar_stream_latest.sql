SELECT DISTINCT listing_id, date, scraped_on, available, price
FROM calendar_history
QUALIFY scraped_on = max(scraped_on) OVER (PARTITION BY listing_id, date)
