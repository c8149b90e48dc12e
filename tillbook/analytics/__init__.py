"""Reports over the staged logs: sales, refunds, customers, site activity, baskets and sketches."""
