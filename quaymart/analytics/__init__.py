"""Analytics jobs for sales, pricing, deliveries, web traffic and trade networks."""
