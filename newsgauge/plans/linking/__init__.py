"""Jobs that join the event feed with the article feed."""
