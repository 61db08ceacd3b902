"""Analytic building blocks, one module per domain.

* ``engagement`` - news click validation, daily active users, click rates, interests.
* ``checkins``   - activity profiles, summaries, correlations, step distances.
* ``density``    - DBSCAN of many independent point sets as joins.
* ``mobility``   - time slots, dominant cells, trajectories, road congestion.
* ``patterns``   - frequent itemsets, association rules, threshold sweeps, titles.
* ``learning``   - text and tag features, naive Bayes, logistic and SVM classifiers.
* ``regression`` - dress sales encoding, ridge and Gaussian models in closed form.
* ``vectors``    - bitmap vectors, scaling, PCA, k-means and fixed-centre assignment.
* ``recommend``  - rating splits, matrix factorisation, baselines, top-k lists.
* ``evaluation`` - accuracy, exact ROC AUC, RMSE, regression metrics.
"""
