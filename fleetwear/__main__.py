from fleetwear.cli import main

main()
