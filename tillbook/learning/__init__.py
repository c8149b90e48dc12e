"""Models trained on the order log. Each trains only on rows dated before its prediction date."""
