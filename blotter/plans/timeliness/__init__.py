"""Impact of late messages on the district report. As in that report, every duplicate and revision is counted."""
