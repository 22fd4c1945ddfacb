FROM verdicts WHERE verdict = 'accepted'
