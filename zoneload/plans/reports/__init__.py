"""Priority lists and summaries of the scored pincodes found in the directory."""
